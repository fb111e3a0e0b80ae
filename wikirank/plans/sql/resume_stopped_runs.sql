-- base: stored_runs
SELECT run_id, iteration, title, rank,
       row_number() OVER (PARTITION BY run_id, iteration ORDER BY rank DESC, title)::BIGINT AS position
FROM (
    SELECT x.run_id, x.iteration, x.title, x.rank FROM resumed x
    JOIN resume_counts c ON c.run_id = x.run_id
    WHERE c.n > 0 AND x.rank >= 5.0::DOUBLE / c.n::DOUBLE
      AND (x.iteration = 8 OR (x.iteration = 1 AND x.from_round = 0))
)
