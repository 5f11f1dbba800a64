SELECT artist, row_number() OVER (PARTITION BY artist ORDER BY landed_at) AS milestone,
       landed_at AS reached_at
FROM {{archive_utc}}
WHERE artist IS NOT NULL
QUALIFY regexp_full_match(CAST(milestone AS VARCHAR), '10+')
