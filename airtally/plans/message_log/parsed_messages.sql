WITH texts AS (
    SELECT * REPLACE (timezone('UTC', msg_ts) AS msg_ts), try(decode(msg_value)) AS value_text
    FROM topic_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS body
    FROM texts
), fields AS (
    SELECT *, body ->> '$.radio' AS radio, body ->> '$.artist' AS artist,
           body ->> '$.title' AS title, body ->> '$.count' AS count_text,
           CASE WHEN json_type(body, '$.count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.count' AS BIGINT) END AS play_count
    FROM objects
)
SELECT *, radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL
          AND play_count IS NOT NULL AS is_valid
FROM fields
