SELECT * REPLACE (timezone('UTC', aired_at) AS aired_at, timezone('UTC', landed_at) AS landed_at)
FROM broadcasts
