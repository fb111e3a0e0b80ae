-- base: stored_runs
SELECT d.run_id, coalesce(c.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT run_id FROM done WHERE kind = 'iter0') d
LEFT JOIN (SELECT run_id, count(*) AS n FROM committed WHERE kind = 'iter0' GROUP BY run_id) c
ON c.run_id = d.run_id
