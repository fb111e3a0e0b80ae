SELECT 0 AS iteration, count(*)::BIGINT AS pages, coalesce(sum(r.rank), 0.0) AS rank_sum,
       coalesce(sum(CASE WHEN coalesce(o.out_degree, 0) = 0 THEN r.rank ELSE 0.0 END), 0.0) AS lost_rank
FROM r0 r LEFT JOIN outdeg o ON o.title = r.title
UNION ALL
SELECT 1 AS iteration, count(*)::BIGINT AS pages, coalesce(sum(r.rank), 0.0) AS rank_sum,
       coalesce(sum(CASE WHEN coalesce(o.out_degree, 0) = 0 THEN r.rank ELSE 0.0 END), 0.0) AS lost_rank
FROM r1 r LEFT JOIN outdeg o ON o.title = r.title
UNION ALL
SELECT 2 AS iteration, count(*)::BIGINT AS pages, coalesce(sum(r.rank), 0.0) AS rank_sum,
       coalesce(sum(CASE WHEN coalesce(o.out_degree, 0) = 0 THEN r.rank ELSE 0.0 END), 0.0) AS lost_rank
FROM r2 r LEFT JOIN outdeg o ON o.title = r.title
UNION ALL
SELECT 3 AS iteration, count(*)::BIGINT AS pages, coalesce(sum(r.rank), 0.0) AS rank_sum,
       coalesce(sum(CASE WHEN coalesce(o.out_degree, 0) = 0 THEN r.rank ELSE 0.0 END), 0.0) AS lost_rank
FROM r3 r LEFT JOIN outdeg o ON o.title = r.title
UNION ALL
SELECT 4 AS iteration, count(*)::BIGINT AS pages, coalesce(sum(r.rank), 0.0) AS rank_sum,
       coalesce(sum(CASE WHEN coalesce(o.out_degree, 0) = 0 THEN r.rank ELSE 0.0 END), 0.0) AS lost_rank
FROM r4 r LEFT JOIN outdeg o ON o.title = r.title
UNION ALL
SELECT 5 AS iteration, count(*)::BIGINT AS pages, coalesce(sum(r.rank), 0.0) AS rank_sum,
       coalesce(sum(CASE WHEN coalesce(o.out_degree, 0) = 0 THEN r.rank ELSE 0.0 END), 0.0) AS lost_rank
FROM r5 r LEFT JOIN outdeg o ON o.title = r.title
UNION ALL
SELECT 6 AS iteration, count(*)::BIGINT AS pages, coalesce(sum(r.rank), 0.0) AS rank_sum,
       coalesce(sum(CASE WHEN coalesce(o.out_degree, 0) = 0 THEN r.rank ELSE 0.0 END), 0.0) AS lost_rank
FROM r6 r LEFT JOIN outdeg o ON o.title = r.title
UNION ALL
SELECT 7 AS iteration, count(*)::BIGINT AS pages, coalesce(sum(r.rank), 0.0) AS rank_sum,
       coalesce(sum(CASE WHEN coalesce(o.out_degree, 0) = 0 THEN r.rank ELSE 0.0 END), 0.0) AS lost_rank
FROM r7 r LEFT JOIN outdeg o ON o.title = r.title
UNION ALL
SELECT 8 AS iteration, count(*)::BIGINT AS pages, coalesce(sum(r.rank), 0.0) AS rank_sum,
       coalesce(sum(CASE WHEN coalesce(o.out_degree, 0) = 0 THEN r.rank ELSE 0.0 END), 0.0) AS lost_rank
FROM r8 r LEFT JOIN outdeg o ON o.title = r.title
