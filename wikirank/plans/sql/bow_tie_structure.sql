, ahead(a, b) AS (
    SELECT title, title FROM ranked UNION SELECT r.a, e.dst FROM ahead r JOIN edges e ON e.src = r.b
), groups AS (
    SELECT x.a AS title, min(x.b) AS first, count(*) AS size FROM ahead x JOIN ahead y ON x.a = y.b AND x.b = y.a GROUP BY x.a
), core AS (
    SELECT title FROM groups WHERE first = (SELECT first FROM groups ORDER BY size DESC, first LIMIT 1)
), joined AS (
    SELECT DISTINCT title FROM reach WHERE comp IN (SELECT title FROM core)
)
SELECT title, CASE WHEN title IN (SELECT title FROM core) THEN 'core'
    WHEN title IN (SELECT a FROM ahead WHERE b IN (SELECT title FROM core)) THEN 'in'
    WHEN title IN (SELECT b FROM ahead WHERE a IN (SELECT title FROM core)) THEN 'out'
    WHEN title IN (SELECT title FROM joined) THEN 'tendril' ELSE 'disconnected' END AS part
FROM ranked
