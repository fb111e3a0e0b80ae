SELECT record_id, title, raw_links FROM raw
