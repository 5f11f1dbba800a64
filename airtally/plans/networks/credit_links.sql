WITH credits AS (
    SELECT DISTINCT line_up, trim(piece, ' ') AS credited_name
    FROM (SELECT row_number() OVER () AS line_up,
                 list_concat([artist], string_split(coalesce(all_artists, ''), ',')) AS pieces
          FROM (SELECT DISTINCT artist, all_artists FROM broadcasts)), unnest(pieces) AS p(piece)
    WHERE trim(piece, ' ') <> ''
)
SELECT DISTINCT a.credited_name AS src, b.credited_name AS dst
FROM credits AS a JOIN credits AS b USING (line_up)
