SELECT title, records::BIGINT AS records, in_edges, in_edges > 0 AS ranked FROM verts WHERE NOT has_body
