-- base: stored_runs
SELECT s.run_id, s.title, coalesce(t.l, []::VARCHAR[]) AS outlinks
FROM (SELECT DISTINCT run_id, src AS title FROM (
        SELECT run_id, unnest(f[2:]) AS src
        FROM (SELECT run_id, string_split(line, chr(9)) AS f FROM committed WHERE kind = 'red'))
      WHERE src <> '') s
LEFT JOIN (SELECT run_id, src AS title, list_sort(list(k)) AS l FROM (
        SELECT run_id, f[1] AS k, unnest(f[2:]) AS src
        FROM (SELECT run_id, string_split(line, chr(9)) AS f FROM committed WHERE kind = 'red'))
      WHERE src <> '' AND NOT starts_with(k, 'redLinks') GROUP BY run_id, src) t
ON t.run_id = s.run_id AND t.title = s.title
