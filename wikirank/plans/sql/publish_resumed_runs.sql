-- base: stored_runs
SELECT run_id, 'outlinks' AS dataset, row_number() OVER (PARTITION BY run_id ORDER BY title)::BIGINT AS position, title,
       NULL::DOUBLE AS rank, list_sort(outlinks) AS outlinks, NULL::BIGINT AS n
FROM q0 WHERE outlinks IS NOT NULL
UNION ALL
SELECT run_id, 'page_count', 1, NULL, NULL, NULL, n FROM resume_counts
UNION ALL
SELECT x.run_id, 'ranking_iter' || x.iteration, row_number() OVER (PARTITION BY x.run_id, x.iteration ORDER BY rank DESC, title)::BIGINT, title, rank, NULL, NULL
FROM resumed x JOIN resume_counts c ON c.run_id = x.run_id
WHERE c.n > 0 AND x.rank >= 5.0::DOUBLE / c.n::DOUBLE AND (x.iteration = 8 OR (x.iteration = 1 AND x.from_round = 0))
