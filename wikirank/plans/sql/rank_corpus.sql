SELECT iteration, title, rank,
       row_number() OVER (PARTITION BY iteration ORDER BY rank DESC, title)::BIGINT AS position
FROM (
    SELECT 1 AS iteration, title, rank FROM r1
    UNION ALL
    SELECT 8 AS iteration, title, rank FROM r8
) WHERE rank >= 5.0::DOUBLE / (SELECT n FROM n)
