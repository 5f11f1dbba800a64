SELECT date_trunc('hour', aired_at) AS hour_start, count(*) FILTER (in_archive) AS events,
       count(*) - count(kept_doc_id) AS not_indexed,
       count(*) FILTER (NOT in_archive) AS not_archived, CAST(sum(removed) AS BIGINT) AS duplicates
FROM {{repair_document_index}}
GROUP BY hour_start
