, steps AS (
    SELECT src, dst FROM edges
    UNION
    SELECT a.src, b.dst FROM edges a JOIN edges b ON b.src = a.dst WHERE b.dst <> a.src
)
SELECT p.title, count(s.dst)::BIGINT AS reach FROM pages p LEFT JOIN steps s ON s.src = p.title GROUP BY p.title
