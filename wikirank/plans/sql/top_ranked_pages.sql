SELECT row_number() OVER (ORDER BY r.rank DESC, r.title)::BIGINT AS position, r.title, r.rank,
       coalesce(v.in_edges, 0)::BIGINT AS in_edges
FROM r8 r LEFT JOIN verts v ON v.title = r.title
QUALIFY position <= 100
