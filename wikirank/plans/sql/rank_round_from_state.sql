-- base: stored_runs
SELECT run_id, iteration, title, rank FROM s1 WHERE from_round < 8
