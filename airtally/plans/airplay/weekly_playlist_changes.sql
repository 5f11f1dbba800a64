WITH entries AS (
    SELECT DISTINCT radio, artist, title, CAST(date_trunc('week', aired_at) AS DATE) AS week_start
    FROM {{complete_events}}
), this_week AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY radio, artist, title) AS is_debut
    FROM entries
), last_week AS (
    SELECT radio, artist, title, week_start + 7 AS week_start, true AS was_listed FROM entries
)
SELECT radio, week_start, count(is_debut) AS songs, count(is_debut) FILTER (was_listed) AS kept,
       count(*) FILTER (was_listed IS NULL) AS added, count(*) FILTER (is_debut IS NULL) AS dropped,
       count(*) FILTER (is_debut) AS debuts
FROM this_week FULL JOIN last_week USING (radio, artist, title, week_start)
GROUP BY radio, week_start
HAVING songs > 0
