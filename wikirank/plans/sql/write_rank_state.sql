SELECT r.title, r.rank,
       CASE WHEN p.title IS NULL THEN NULL ELSE coalesce(l.outlinks, []::VARCHAR[]) END AS outlinks
FROM r8 r LEFT JOIN pages p ON p.title = r.title
LEFT JOIN (
    SELECT src AS title, list_sort(flatten(list(list_transform(range(edges), lambda i: dst)))) AS outlinks
    FROM edges GROUP BY src
) l ON l.title = r.title
