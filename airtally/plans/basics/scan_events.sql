SELECT * EXCLUDE (landed_at) FROM {{archive_utc}}
