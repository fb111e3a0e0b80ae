SELECT CAST(revision_time AS DATE) AS day, count(DISTINCT record_id)::BIGINT AS records,
       count(DISTINCT title)::BIGINT AS titles
FROM revs WHERE revision_time IS NOT NULL GROUP BY CAST(revision_time AS DATE)
