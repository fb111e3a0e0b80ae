SELECT (SELECT count(*) FROM titles)::BIGINT AS titles, (SELECT n FROM n)::BIGINT AS n
