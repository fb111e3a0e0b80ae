SELECT record_id, any_value(dump_name) AS dump_name, count(*)::BIGINT AS copies
FROM page_records GROUP BY record_id HAVING count(*) >= 2
