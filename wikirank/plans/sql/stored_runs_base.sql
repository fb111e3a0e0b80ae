-- Shared definitions over the run_files table: folder kinds, finished folders,
-- committed lines, parsed link lists, rank state and page counts.
WITH rf AS (
    SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           regexp_extract(path, '([^/]*)$', 1) AS file,
           contains('/' || path || '/', '/_temporary/') AS tmp
    FROM run_files
),
rk AS (
    SELECT *,
           CASE WHEN folder = 'tmp/red' THEN 'red'
                WHEN folder = 'tmp/iter0' THEN 'iter0'
                WHEN folder = 'tmp/count' THEN 'count'
                WHEN regexp_matches(folder, '^tmp/iter[0-9]+$')
                     AND CAST(regexp_extract(folder, '^tmp/iter([0-9]+)$', 1) AS INTEGER) >= 1 THEN 'state'
                ELSE 'other' END AS kind,
           TRY_CAST(regexp_extract(folder, '^tmp/iter([0-9]+)$', 1) AS INTEGER) AS iteration
    FROM rf
),
done AS (
    SELECT DISTINCT run_id, folder, kind, iteration FROM rk WHERE file = '_SUCCESS' AND NOT tmp
),
committed AS (
    SELECT rk.* FROM rk JOIN (SELECT DISTINCT run_id, folder FROM done) d
        ON d.run_id = rk.run_id AND d.folder = rk.folder
    WHERE rk.line IS NOT NULL AND NOT rk.tmp AND starts_with(rk.file, 'part-')
),
inlists AS (
    SELECT run_id,
           CASE WHEN starts_with(f[1], 'redLinks') THEN substr(f[1], 9) ELSE f[1] END AS title,
           starts_with(f[1], 'redLinks') AS is_red,
           list_sort(list_filter(f[2:], lambda x: x <> '')) AS links
    FROM (SELECT run_id, string_split(line, chr(9)) AS f FROM committed WHERE kind = 'red')
    WHERE f[1] <> 'redLinks'
),
outlists AS (
    SELECT run_id, f[1] AS title,
           list_sort(list_filter(list_concat(
               [CASE WHEN starts_with(f[2], ' ') THEN substr(f[2], 2) ELSE f[2] END], f[3:]),
               lambda x: x <> '')) AS links
    FROM (SELECT run_id, string_split(line, chr(9)) AS f FROM committed WHERE kind = 'iter0')
),
state AS (
    SELECT run_id, iteration, f[1] AS title, TRY_CAST(f[2] AS DOUBLE) AS rank,
           CASE WHEN len(f) <= 2 THEN NULL ELSE list_sort(list_filter(f[3:], lambda x: x <> '')) END AS outlinks
    FROM (SELECT run_id, iteration, string_split(line, chr(9)) AS f FROM committed WHERE kind = 'state')
),
counts AS (
    SELECT run_id, max(CAST(regexp_extract(line, '^N = ([0-9]+)\t$', 1) AS BIGINT)) AS n
    FROM committed WHERE kind = 'count' AND regexp_matches(line, '^N = [0-9]+\t$') GROUP BY run_id
),
latest AS (
    SELECT s.* FROM state s
    JOIN (SELECT run_id, max(iteration) AS it FROM state GROUP BY run_id) m
      ON m.run_id = s.run_id AND m.it = s.iteration
)
