-- base: stored_runs
SELECT line_id, run_id, path, reason FROM (
    SELECT rk.line_id, rk.run_id, rk.path,
           CASE WHEN rk.tmp OR d.folder IS NULL THEN 'uncommitted'
                WHEN rk.kind = 'state' AND (len(string_split(rk.line, chr(9))) < 2
                     OR string_split(rk.line, chr(9))[1] = ''
                     OR TRY_CAST(string_split(rk.line, chr(9))[2] AS DOUBLE) IS NULL) THEN 'malformed'
                WHEN rk.kind = 'count' AND NOT regexp_matches(rk.line, '^N = [0-9]+\t$') THEN 'malformed'
                WHEN rk.kind IN ('red', 'iter0') AND NOT contains(rk.line, chr(9)) THEN 'malformed'
           END AS reason
    FROM rk LEFT JOIN (SELECT DISTINCT run_id, folder FROM done) d
      ON d.run_id = rk.run_id AND d.folder = rk.folder
    WHERE rk.line IS NOT NULL
) WHERE reason IS NOT NULL
