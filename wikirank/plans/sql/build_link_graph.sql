SELECT p.title, coalesce(l.outlinks, []::VARCHAR[]) AS outlinks,
       length(coalesce(l.outlinks, []::VARCHAR[]))::BIGINT AS out_degree
FROM pages p LEFT JOIN (
    SELECT src AS title, list_sort(flatten(list(list_transform(range(edges), lambda i: dst)))) AS outlinks
    FROM edges GROUP BY src
) l ON l.title = p.title
