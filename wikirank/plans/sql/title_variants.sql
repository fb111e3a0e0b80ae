SELECT title, list_sort(list(DISTINCT raw_title)) AS variants, count(*)::BIGINT AS records
FROM pages_parsed GROUP BY title HAVING count(DISTINCT raw_title) >= 2
