-- base: stored_runs
SELECT run_id, iteration, title, rank, outlinks FROM state
