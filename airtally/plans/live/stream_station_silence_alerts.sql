SELECT radio, aired_at AS silent_since,
       lead(aired_at) OVER (PARTITION BY radio ORDER BY aired_at) AS resumed_at
FROM (SELECT DISTINCT radio, aired_at FROM {{timely_feed}} WHERE radio IS NOT NULL)
QUALIFY coalesce(resumed_at, max(aired_at) OVER ()) > aired_at + INTERVAL 6 HOUR
