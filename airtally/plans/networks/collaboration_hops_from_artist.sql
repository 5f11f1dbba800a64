WITH RECURSIVE links AS MATERIALIZED {{credit_links}},
reached(credited_name, hops, via_name) USING KEY (credited_name) AS (
    SELECT DISTINCT src, 0, CAST(NULL AS VARCHAR) FROM links WHERE src = 'Quorvel Nimbrath'
    UNION ALL
    SELECT dst, min(hops) + 1, min(src)
    FROM reached JOIN links ON src = credited_name
    WHERE dst NOT IN (SELECT credited_name FROM recurring.reached)
    GROUP BY dst
)
SELECT * FROM reached
