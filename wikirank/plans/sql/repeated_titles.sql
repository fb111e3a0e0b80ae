SELECT title, records::BIGINT AS records, with_body::BIGINT AS with_body, out_degree FROM verts WHERE records >= 2
