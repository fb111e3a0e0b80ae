SELECT v.title, coalesce(r.red, 0)::BIGINT AS red_links, v.in_edges
FROM verts v LEFT JOIN (SELECT src, sum(links) AS red FROM red GROUP BY src) r ON r.src = v.title
WHERE v.has_body AND v.out_degree = 0
