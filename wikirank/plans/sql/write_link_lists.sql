SELECT 'out' AS direction, p.title || chr(9) || ' ' || array_to_string(coalesce(l.outlinks, []::VARCHAR[]), chr(9)) AS line
FROM pages p LEFT JOIN (
    SELECT src AS title, list_sort(flatten(list(list_transform(range(edges), lambda i: dst)))) AS outlinks
    FROM edges GROUP BY src
) l ON l.title = p.title
UNION ALL
SELECT 'in' AS direction,
       CASE WHEN coalesce(l.is_red, false) THEN 'redLinks' ELSE '' END || coalesce(l.title, t.title) || chr(9)
       || array_to_string(coalesce(l.inlinks, []::VARCHAR[]), chr(9)) AS line
FROM (
    SELECT dst AS title, bool_or(dst NOT IN (SELECT title FROM titles)) AS is_red,
           list_sort(flatten(list(list_transform(range(links), lambda i: src)))) AS inlinks
    FROM pairs GROUP BY dst
) l FULL OUTER JOIN titles t ON l.title = t.title
