SELECT row_number() OVER (ORDER BY rank DESC, title)::BIGINT AS position, title, rank FROM r8
