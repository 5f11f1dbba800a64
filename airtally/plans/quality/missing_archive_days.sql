WITH runs AS (
    SELECT radio, air_date + 1 AS first_missing,
           lead(air_date) OVER (PARTITION BY radio ORDER BY air_date) - 1 AS last_missing
    FROM (SELECT DISTINCT radio, CAST(aired_at AS DATE) AS air_date FROM {{archive_utc}})
    WHERE radio IS NOT NULL AND air_date IS NOT NULL
    QUALIFY first_missing <= last_missing
)
SELECT *, (SELECT count(*) FROM {{feed_utc}} AS feed
           WHERE feed.radio = runs.radio
             AND CAST(aired_at AS DATE) BETWEEN first_missing AND last_missing) AS feed_events
FROM runs
