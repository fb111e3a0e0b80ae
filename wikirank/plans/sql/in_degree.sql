SELECT title, in_edges, referring_pages FROM verts WHERE has_body OR in_edges > 0
