, occurrences AS (
    SELECT title AS src, regexp_replace(unnest(raw_links), '[\[\]]', '', 'g') AS x FROM raw
), labelled AS (
    SELECT src, trim(regexp_replace(CASE WHEN contains(x, '|') THEN x[strpos(x, '|') + 1:] ELSE x END, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS label,
           regexp_replace(split_part(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '|', 1), '[ \t\n\x0B\f\r]', '_', 'g') AS title
    FROM occurrences
), counted AS (
    SELECT label, title, count(*) AS links FROM labelled
    WHERE label <> '' AND title <> src AND title IN (SELECT title FROM titles) GROUP BY label, title
)
SELECT label, title, links, links::DOUBLE / sum(links) OVER (PARTITION BY label)::DOUBLE AS share,
       row_number() OVER (PARTITION BY label ORDER BY links DESC, title) AS position
FROM counted
