WITH spellings AS (
    SELECT artist AS spelling, count(*) AS plays,
           lower(trim(regexp_replace(artist, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')) AS folded
    FROM broadcasts
    GROUP BY artist
)
SELECT spelling,
       first(spelling) OVER (PARTITION BY folded ORDER BY plays DESC, spelling) AS canonical_artist,
       plays, CAST(sum(plays) OVER (PARTITION BY folded) AS BIGINT) AS group_plays
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
