SELECT p.title, coalesce(s.t, 0)::BIGINT AS targets, coalesce(s.r, 0)::BIGINT AS red_targets,
       CASE WHEN coalesce(s.t, 0) > 0 THEN s.r::DOUBLE / s.t::DOUBLE END AS red_share
FROM pages p LEFT JOIN (
    SELECT src, sum(links) AS t,
           sum(CASE WHEN dst NOT IN (SELECT title FROM titles) THEN links ELSE 0 END) AS r
    FROM pairs GROUP BY src
) s ON s.src = p.title
