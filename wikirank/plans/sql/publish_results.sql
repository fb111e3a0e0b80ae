SELECT 'outlinks' AS dataset, row_number() OVER (ORDER BY p.title)::BIGINT AS position, p.title,
       NULL::DOUBLE AS rank, coalesce(l.outlinks, []::VARCHAR[]) AS outlinks, NULL::BIGINT AS n
FROM pages p LEFT JOIN (
    SELECT src AS title, list_sort(flatten(list(list_transform(range(edges), lambda i: dst)))) AS outlinks
    FROM edges GROUP BY src
) l ON l.title = p.title
UNION ALL
SELECT 'page_count', 1, NULL, NULL, NULL, (SELECT n FROM n)
UNION ALL
SELECT 'ranking_iter' || iteration, row_number() OVER (PARTITION BY iteration ORDER BY rank DESC, title)::BIGINT,
       title, rank, NULL, NULL
FROM (
    SELECT 1 AS iteration, title, rank FROM r1
    UNION ALL
    SELECT 8 AS iteration, title, rank FROM r8
) WHERE rank >= 5.0::DOUBLE / (SELECT n FROM n)
