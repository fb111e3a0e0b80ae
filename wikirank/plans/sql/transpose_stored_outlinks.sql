-- base: stored_runs
SELECT t.run_id, t.title, coalesce(l.l, []::VARCHAR[]) AS inlinks
FROM (SELECT run_id, title FROM outlists
      UNION SELECT run_id, unnest(links) AS title FROM outlists) t
LEFT JOIN (SELECT run_id, dst AS title, list_sort(list(src)) AS l
           FROM (SELECT run_id, title AS src, unnest(links) AS dst FROM outlists) GROUP BY run_id, dst) l
ON l.run_id = t.run_id AND l.title = t.title
