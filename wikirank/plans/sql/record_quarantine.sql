SELECT record_id, dump_name, 'cut_off' AS reason FROM scanned WHERE NOT complete
UNION ALL
SELECT record_id, dump_name, 'unclosed_page' FROM scanned WHERE complete AND len(string_split(xml, '<page>')) > 2
UNION ALL
SELECT s.record_id, s.dump_name, 'no_title' FROM scanned s JOIN parsed p ON p.record_id = s.record_id WHERE p.raw_title IS NULL
UNION ALL
SELECT s.record_id, s.dump_name, 'blank_title' FROM scanned s JOIN parsed p ON p.record_id = s.record_id
WHERE p.raw_title IS NOT NULL AND p.title = ''
