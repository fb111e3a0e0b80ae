-- Shared definitions: kept records, titles (T), pages (V), link pairs, edges (E),
-- red links and ranked titles (U) of the page_records table.
WITH RECURSIVE recs AS (
    SELECT DISTINCT ON (record_id) record_id, dump_name, xml FROM page_records
),
scanned AS (
    SELECT record_id, dump_name, xml,
           strpos(xml, '</page>') > 0 AS complete,
           string_split(xml, '<page>')[-1] AS kept
    FROM recs
),
titled AS (
    SELECT record_id,
           CASE WHEN regexp_matches(kept, '(?s)<title>.*?</title>')
                THEN regexp_extract(kept, '(?s)<title>(.*?)</title>', 1) END AS raw_title,
           CASE WHEN regexp_matches(kept, '(?s)<text.*?</text>')
                THEN regexp_extract(kept, '(?s)<text.*?</text>', 0) END AS body
    FROM scanned WHERE complete
),
parsed AS (
    SELECT record_id, raw_title,
           replace(regexp_replace(raw_title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ', '_') AS title,
           body
    FROM titled
),
pages_parsed AS (
    SELECT * FROM parsed WHERE title IS NOT NULL AND title <> ''
),
raw AS (
    SELECT record_id, title, body IS NOT NULL AS has_body,
           coalesce(regexp_extract_all(body, '(?s)\[\[(.*?)\]\]', 1), []::VARCHAR[]) AS raw_links
    FROM pages_parsed
),
normalized AS (
    SELECT record_id, title, has_body, raw_links,
           list_filter(list_transform(raw_links, lambda x:
               regexp_replace(split_part(regexp_replace(regexp_replace(x, '[\[\]]', '', 'g'),
                   '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '|', 1), '[ \t\n\x0B\f\r]', '_', 'g')),
               lambda x: x <> '') AS links
    FROM raw
),
linked AS (
    SELECT record_id, title, has_body,
           list_sort(list_distinct(list_filter(links, lambda x: x <> title))) AS links
    FROM normalized
),
titles AS (
    SELECT title, bool_or(has_body) AS has_body, count(*) AS records,
           count(*) FILTER (WHERE has_body) AS with_body
    FROM linked GROUP BY title
),
pairs AS (
    SELECT src, dst, count(*) AS links FROM (
        SELECT title AS src, unnest(links) AS dst FROM linked WHERE has_body
    ) GROUP BY src, dst
),
edges AS (
    SELECT p.src, p.dst, p.links AS edges FROM pairs p WHERE p.dst IN (SELECT title FROM titles)
),
red AS (
    SELECT p.src, p.dst, p.links FROM pairs p WHERE p.dst NOT IN (SELECT title FROM titles)
),
pages AS (
    SELECT title FROM titles WHERE has_body
),
n AS (
    SELECT count(*)::BIGINT AS n FROM pages
),
outdeg AS (
    SELECT p.title, coalesce(sum(e.edges), 0)::BIGINT AS out_degree
    FROM pages p LEFT JOIN edges e ON e.src = p.title GROUP BY p.title
),
ranked AS (
    SELECT title FROM pages UNION SELECT dst FROM edges
),
r0 AS (
    SELECT title, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM pages
),
indeg AS (
    SELECT dst AS title, sum(edges)::BIGINT AS in_edges, count(*)::BIGINT AS referring_pages
    FROM edges GROUP BY dst
),
verts AS (
    SELECT t.title, t.has_body, t.records, t.with_body, o.out_degree,
           coalesce(i.in_edges, 0)::BIGINT AS in_edges,
           coalesce(i.referring_pages, 0)::BIGINT AS referring_pages
    FROM titles t LEFT JOIN outdeg o ON o.title = t.title LEFT JOIN indeg i ON i.title = t.title
),
und(a, b) AS (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
),
reach(title, comp) AS (
    SELECT title, title FROM ranked
    UNION
    SELECT u.b, r.comp FROM reach r JOIN und u ON u.a = r.title
),
revs AS (
    SELECT p.record_id, p.title,
           try_strptime(CASE WHEN regexp_matches(s.kept, '(?s)<revision>.*?<timestamp>(.*?)</timestamp>')
               THEN regexp_extract(s.kept, '(?s)<revision>.*?<timestamp>(.*?)</timestamp>', 1) END,
               '%Y-%m-%dT%H:%M:%SZ') AS revision_time,
           TRY_CAST(CASE WHEN regexp_matches(s.kept, '(?s)<revision>.*?<id>(.*?)</id>')
               THEN regexp_extract(s.kept, '(?s)<revision>.*?<id>(.*?)</id>', 1) END AS BIGINT) AS revision_id
    FROM pages_parsed p JOIN scanned s ON s.record_id = p.record_id
)
