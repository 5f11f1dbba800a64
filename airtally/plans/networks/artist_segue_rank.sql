WITH RECURSIVE airings AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY radio ORDER BY aired_at) AS turn
    FROM (SELECT DISTINCT radio, aired_at, artist FROM {{archive_utc}}
          WHERE radio IS NOT NULL AND aired_at IS NOT NULL AND artist IS NOT NULL)
), edges AS MATERIALIZED (
    SELECT a.artist AS src, b.artist AS dst, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY a.artist) AS part
    FROM airings AS a JOIN airings AS b ON b.radio = a.radio AND b.turn = a.turn + 1
    WHERE a.artist <> b.artist AND b.aired_at <= a.aired_at + INTERVAL 10 MINUTE
    GROUP BY a.artist, b.artist
), scores(step, artist, size, score) AS (
    SELECT 0, artist, count(*) OVER (), 1 / count(*) OVER () FROM airings GROUP BY artist
    UNION ALL
    SELECT step + 1, artist, size, 0.15 / size + 0.85 * (coalesce(received, 0) + stranded / size)
    FROM (SELECT *, sum(if(artist IN (SELECT src FROM edges), 0, score)) OVER () AS stranded
          FROM scores)
    LEFT JOIN (SELECT dst AS artist, sum(score * part) AS received
               FROM scores JOIN edges ON src = artist GROUP BY dst) USING (artist)
    WHERE step < 20
)
SELECT artist, score,
       (SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) FROM edges WHERE dst = artist) AS segues_in
FROM scores
WHERE step = 20
