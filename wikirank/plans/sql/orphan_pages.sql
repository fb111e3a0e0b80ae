SELECT title, out_degree FROM verts WHERE has_body AND in_edges = 0
