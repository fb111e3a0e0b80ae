SELECT coalesce(a.title, b.title) AS title, a.rank AS rank_iter1, b.rank AS rank_iter8,
       a.pos AS position_iter1, b.pos AS position_iter8, b.rank - a.rank AS rank_change
FROM (SELECT title, rank, row_number() OVER (ORDER BY rank DESC, title)::BIGINT AS pos FROM r1) a
FULL OUTER JOIN (SELECT title, rank, row_number() OVER (ORDER BY rank DESC, title)::BIGINT AS pos FROM r8) b
ON a.title = b.title
