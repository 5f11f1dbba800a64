SELECT * REPLACE (timezone('UTC', aired_at) AS aired_at)
FROM index_documents
