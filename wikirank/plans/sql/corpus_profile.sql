SELECT (SELECT count(*) FROM page_records)::BIGINT AS rows_read,
       (SELECT count(DISTINCT record_id) FROM page_records)::BIGINT AS records,
       (SELECT count(*) FROM linked)::BIGINT AS kept_records,
       (SELECT count(*) FROM titles)::BIGINT AS titles,
       (SELECT n FROM n)::BIGINT AS pages,
       (SELECT coalesce(sum(edges), 0) FROM edges)::BIGINT AS edges,
       (SELECT coalesce(sum(links), 0) FROM red)::BIGINT AS red_links,
       (SELECT count(*) FROM verts WHERE has_body AND out_degree = 0)::BIGINT AS empty_outlink_pages,
       (SELECT count(*) FROM ranked)::BIGINT AS ranked_titles,
       (SELECT coalesce(max(in_edges), 0) FROM verts)::BIGINT AS max_in_edges
