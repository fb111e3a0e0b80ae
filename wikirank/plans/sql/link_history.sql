, ordered AS (
    SELECT r.*, l.links, row_number() OVER w AS place, lead(revision_time) OVER w AS next_time
    FROM revs r JOIN linked l ON l.record_id = r.record_id WHERE revision_time IS NOT NULL
    WINDOW w AS (PARTITION BY r.title ORDER BY revision_time, revision_id NULLS FIRST, r.record_id)
), held AS (
    SELECT *, place - row_number() OVER (PARTITION BY title, target ORDER BY place) AS stretch
    FROM (SELECT title, record_id, revision_time, next_time, place, unnest(links) AS target FROM ordered)
)
SELECT title, target, arg_min(record_id, place) AS record_id, min(revision_time) AS added_at,
       nullif(arg_max(coalesce(next_time, 'infinity'::TIMESTAMP), place), 'infinity'::TIMESTAMP) AS removed_at, count(*) AS revisions
FROM held GROUP BY title, target, stretch
