-- base: stored_runs
SELECT run_id, 'in' AS direction, title, is_red, links FROM inlists
UNION ALL
SELECT run_id, 'out' AS direction, title, NULL::BOOLEAN AS is_red, links FROM outlists
