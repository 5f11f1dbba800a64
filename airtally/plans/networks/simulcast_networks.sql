WITH RECURSIVE aired AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY radio) AS airings
    FROM (SELECT DISTINCT * FROM {{complete_events}})
), links AS MATERIALIZED (
    SELECT a.radio AS src, b.radio AS dst
    FROM aired AS a JOIN aired AS b USING (aired_at, artist, title)
    GROUP BY a.radio, b.radio, a.airings, b.airings
    HAVING count(*) >= 20 AND 10 * count(*) >= 3 * least(a.airings, b.airings)
), reached(radio, airings, other) AS (
    SELECT radio, airings, radio FROM aired
    UNION
    SELECT radio, airings, dst FROM reached JOIN links ON src = other
)
SELECT radio, airings, min(other) AS network_label,
       count(*) OVER (PARTITION BY min(other)) AS network_size
FROM reached
GROUP BY radio, airings
