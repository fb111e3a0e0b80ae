-- base: stored_runs
SELECT l.run_id, l.iteration, l.title, l.rank,
       row_number() OVER (PARTITION BY l.run_id ORDER BY l.rank DESC, l.title)::BIGINT AS position
FROM latest l JOIN counts c ON c.run_id = l.run_id
WHERE c.n > 0 AND l.rank >= 5.0::DOUBLE / c.n::DOUBLE
