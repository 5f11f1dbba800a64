WITH shifts AS (
    SELECT radio, count(*) AS events,
           CASE WHEN air_year BETWEEN 1900 AND 2100 AND air_hour BETWEEN 0 AND 23
                     AND air_minute BETWEEN 0 AND 59
                THEN date_sub('minute', date_trunc('minute', aired_at),
                              try(make_timestamp(air_year, air_month, air_day, air_hour,
                                                 air_minute, 0))) END AS shift
    FROM {{archive_utc}}
    WHERE radio IS NOT NULL
    GROUP BY radio, shift
), radios AS (
    SELECT radio, CAST(sum(events) AS BIGINT) AS total,
           first(shift ORDER BY events DESC, shift) FILTER (shift IS NOT NULL) AS offset_minutes,
           coalesce(max(events) FILTER (shift IS NOT NULL), 0) AS agreeing,
           coalesce(max(events) FILTER (shift IS NULL), 0) AS unusable
    FROM shifts
    GROUP BY radio
)
SELECT radio, offset_minutes, agreeing, total - agreeing - unusable AS disagreeing, unusable
FROM radios
