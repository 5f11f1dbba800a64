SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM {{lower_cased_documents}}
WINDOW copies AS (PARTITION BY text)
