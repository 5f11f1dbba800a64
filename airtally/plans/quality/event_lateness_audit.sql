WITH lags AS (
    SELECT radio,
           greatest(0, max(epoch_us(aired_at)) OVER landed_earlier - epoch_us(aired_at)) AS lag
    FROM {{feed_utc}}
    WHERE aired_at <= landed_at
    WINDOW landed_earlier AS (ORDER BY epoch_us(landed_at)
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT radio, count(*) AS event_count, count(*) FILTER (lag > 60000000) AS over_1m,
       count(*) FILTER (lag > 600000000) AS over_10m,
       count(*) FILTER (lag > 3600000000) AS over_60m, max(lag) // 1000000 AS max_lag_seconds
FROM lags
GROUP BY radio
