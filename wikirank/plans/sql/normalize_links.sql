SELECT record_id, title, links FROM normalized
