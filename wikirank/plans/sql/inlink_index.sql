SELECT coalesce(l.title, t.title) AS title, coalesce(l.is_red, false) AS is_red,
       coalesce(l.inlinks, []::VARCHAR[]) AS inlinks
FROM (
    SELECT dst AS title, bool_or(dst NOT IN (SELECT title FROM titles)) AS is_red,
           list_sort(flatten(list(list_transform(range(links), lambda i: src)))) AS inlinks
    FROM pairs GROUP BY dst
) l FULL OUTER JOIN titles t ON l.title = t.title
