SELECT 'out' AS direction, out_degree AS degree, count(*)::BIGINT AS pages FROM verts WHERE has_body GROUP BY out_degree
UNION ALL
SELECT 'in' AS direction, in_edges AS degree, count(*)::BIGINT AS pages FROM verts WHERE has_body OR in_edges > 0 GROUP BY in_edges
