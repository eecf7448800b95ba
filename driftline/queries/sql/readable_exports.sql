-- The exports whose text is one complete JSON object.
SELECT export_id, document
FROM (SELECT export_id, try_cast(document_json AS JSON) AS document FROM export_documents)
WHERE json_type(document) = 'OBJECT'
