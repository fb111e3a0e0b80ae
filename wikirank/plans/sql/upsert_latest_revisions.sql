SELECT title, record_id, revision_id, revision_time FROM revs
QUALIFY row_number() OVER (PARTITION BY title
    ORDER BY revision_time DESC NULLS LAST, revision_id DESC NULLS LAST, record_id DESC) = 1
