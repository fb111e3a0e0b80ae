-- base: stored_runs
SELECT run_id, title, rank FROM s8 WHERE from_round < 8
