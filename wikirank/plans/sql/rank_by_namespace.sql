SELECT ns AS namespace, count(*)::BIGINT AS titles, sum(rank) AS rank_sum,
       arg_min(title, (-rank, title)) AS top_title, max(rank) AS top_rank
FROM (
    SELECT title, rank,
           CASE WHEN regexp_matches(title, '^[\p{L}\p{M}_]+:([^_]|$)') THEN regexp_extract(title, '^([\p{L}\p{M}_]+):', 1)
                ELSE '(main)' END AS ns
    FROM r8
) GROUP BY ns
