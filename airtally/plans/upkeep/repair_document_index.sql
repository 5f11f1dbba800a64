SELECT radio, artist, title, aired_at, min(doc_id) AS kept_doc_id,
       greatest(count(doc_id) - 1, 0) AS removed, bool_or(doc_id IS NULL) AS in_archive
FROM (SELECT * FROM {{documents_utc}} UNION ALL BY NAME SELECT * FROM {{filter_artist}})
GROUP BY radio, artist, title, aired_at
