WITH RECURSIVE links AS MATERIALIZED {{credit_links}},
reached(origin, credited_name) AS (
    SELECT src, src FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT origin, dst FROM reached JOIN links ON src = credited_name WHERE dst > origin
)
SELECT credited_name, min(origin) AS group_label,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY credited_name
