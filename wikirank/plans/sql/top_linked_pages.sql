SELECT row_number() OVER (ORDER BY in_edges DESC, title)::BIGINT AS position, title, in_edges, referring_pages
FROM verts WHERE has_body OR in_edges > 0
QUALIFY position <= 100
