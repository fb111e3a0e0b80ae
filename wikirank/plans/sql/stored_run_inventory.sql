-- base: stored_runs
SELECT r.run_id,
       CASE WHEN d.last_round IS NOT NULL THEN 'ranked' WHEN d.i0 THEN 'pruned'
            WHEN d.red THEN 'parsed' ELSE 'empty' END AS stage,
       d.last_round::INTEGER AS last_round, c.n::BIGINT AS n, r.unc::BIGINT AS uncommitted_lines
FROM (SELECT run_id, count(*) FILTER (WHERE line IS NOT NULL AND tmp) AS unc FROM rk GROUP BY run_id) r
LEFT JOIN (SELECT run_id, max(iteration) FILTER (WHERE kind = 'state') AS last_round,
                  bool_or(kind = 'iter0') AS i0, bool_or(kind = 'red') AS red
           FROM done GROUP BY run_id) d ON d.run_id = r.run_id
LEFT JOIN counts c ON c.run_id = r.run_id
