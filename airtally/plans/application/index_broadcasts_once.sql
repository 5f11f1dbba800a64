SELECT sha256(CAST(to_json([radio, artist, title, CAST(epoch_us(aired_at) AS VARCHAR)]) AS VARCHAR))
           AS doc_id,
       radio, artist, title, aired_at, all_artists, landed_at
FROM {{feed_utc}}
QUALIFY row_number() OVER (PARTITION BY radio, artist, title, aired_at
                           ORDER BY landed_at DESC, all_artists DESC NULLS LAST) = 1
