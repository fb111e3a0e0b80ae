SELECT coalesce(m.dump_name, l.dump_name) AS dump_name, m.declared_pages::BIGINT AS declared_pages,
       coalesce(l.loaded, 0)::BIGINT AS loaded_records, coalesce(l.cut, 0)::BIGINT AS cut_off_records,
       CASE WHEN m.dump_name IS NOT NULL AND coalesce(l.loaded, 0) = 0 THEN 'missing'
            WHEN m.dump_name IS NULL THEN 'unlisted'
            WHEN m.declared_pages IS NULL THEN 'unknown'
            WHEN l.loaded < m.declared_pages THEN 'short'
            WHEN l.loaded = m.declared_pages THEN 'ok'
            ELSE 'over' END AS status
FROM (SELECT dump_name, declared_pages FROM dump_files
      QUALIFY row_number() OVER (PARTITION BY dump_name ORDER BY listed_at DESC) = 1) m
FULL OUTER JOIN (SELECT dump_name, count(*) AS loaded, count(*) FILTER (WHERE NOT complete) AS cut
                 FROM scanned GROUP BY dump_name) l ON l.dump_name = m.dump_name
