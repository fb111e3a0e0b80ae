SELECT dst AS title, count(*)::BIGINT AS referring_pages, sum(links)::BIGINT AS referring_records
FROM red GROUP BY dst
