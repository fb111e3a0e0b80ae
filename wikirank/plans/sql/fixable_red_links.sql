SELECT target, c.f AS fixed_title, c.fix AS fix, referring_records
FROM (
    SELECT target, referring_records, unnest([
        {'o': 0, 'fix': 'section', 'f': split_part(target, '#', 1)},
        {'o': 1, 'fix': 'trailing_underscore', 'f': regexp_replace(target, '_+$', '')},
        {'o': 2, 'fix': 'first_letter_case', 'f': upper(substr(target, 1, 1)) || substr(target, 2)},
        {'o': 3, 'fix': 'leading_colon', 'f': CASE WHEN starts_with(target, ':') THEN substr(target, 2) ELSE target END},
        {'o': 4, 'fix': 'unicode_form', 'f': nfc_normalize(target)},
        {'o': 5, 'fix': 'spacing', 'f': regexp_replace(target, '[_\x{00A0}]+', '_', 'g')}
    ]) AS c
    FROM (SELECT dst AS target, sum(links)::BIGINT AS referring_records FROM red GROUP BY dst)
)
WHERE c.f <> target AND c.f IN (SELECT title FROM titles)
QUALIFY row_number() OVER (PARTITION BY target ORDER BY c.o) = 1
