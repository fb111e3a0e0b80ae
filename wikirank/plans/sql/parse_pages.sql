SELECT record_id, title, body FROM pages_parsed
