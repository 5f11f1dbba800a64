SELECT *
FROM {{feed_utc}}
WHERE aired_at <= landed_at AND landed_at < aired_at + INTERVAL 10 MINUTE
