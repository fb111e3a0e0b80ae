SELECT row_number() OVER (ORDER BY referring_pages DESC, referring_records DESC, title)::BIGINT AS position,
       title, referring_pages, referring_records
FROM (SELECT dst AS title, count(*)::BIGINT AS referring_pages, sum(links)::BIGINT AS referring_records
      FROM red GROUP BY dst)
