, cites AS (
    SELECT record_id, unnest(links) AS t FROM linked
), known AS (
    SELECT record_id, t FROM cites WHERE t IN (SELECT title FROM titles)
), cited AS (
    SELECT t, count(*) AS c FROM known GROUP BY t
), shared AS (
    SELECT a.t AS title, b.t AS related_title, count(*) AS shared_records
    FROM known a JOIN known b ON a.record_id = b.record_id AND a.t <> b.t
    GROUP BY a.t, b.t HAVING count(*) >= 2
), scored AS (
    SELECT s.*, shared_records::DOUBLE / (a.c + b.c - shared_records)::DOUBLE AS similarity
    FROM shared s JOIN cited a ON a.t = s.title JOIN cited b ON b.t = s.related_title
)
SELECT title, position, related_title, shared_records, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY similarity DESC, shared_records DESC, related_title) AS position FROM scored
) WHERE position <= 10
