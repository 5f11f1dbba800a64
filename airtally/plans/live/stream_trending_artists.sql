WITH counted AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, aired_at) - to_minutes(15 * back) AS window_start,
           artist, count(*) AS plays
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {{timely_feed}})
    WHERE artist IS NOT NULL
    GROUP BY window_start, artist
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, artist) AS INTEGER)
           AS artist_rank,
       artist, plays
FROM counted
QUALIFY artist_rank <= 5
