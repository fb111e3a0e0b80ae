SELECT record_id, title, list_filter(links, lambda x: x <> title) AS links FROM normalized
