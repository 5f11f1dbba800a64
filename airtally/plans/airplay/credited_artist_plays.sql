WITH credits AS (
    SELECT radio, trim(artist, ' ') AS lead_name,
           unnest(list_distinct(list_transform(
               list_concat([artist], string_split(coalesce(all_artists, ''), ',')),
               lambda piece: trim(piece, ' ')))) AS credited_name
    FROM broadcasts
)
SELECT credited_name, count(*) FILTER (credited_name = lead_name) AS lead_plays,
       count(*) FILTER (credited_name IS DISTINCT FROM lead_name) AS guest_plays,
       count(DISTINCT radio) AS radios
FROM credits
WHERE credited_name <> ''
GROUP BY credited_name
