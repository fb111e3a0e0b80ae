SELECT 1 AS iteration, title, rank FROM r1
UNION ALL
SELECT 8 AS iteration, title, rank FROM r8
