SELECT term, CAST(aired_at AS DATE) AS air_date, radio, count(DISTINCT doc_id) AS hits,
       count(DISTINCT title) AS titles
FROM (SELECT *, lower(unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+'))) AS term
      FROM {{documents_utc}})
WHERE term IN ('velvet', 'harbor', 'mañana')
GROUP BY term, air_date, radio
