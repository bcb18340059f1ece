-- The 500 oldest unparsed stored documents with their rank.
SELECT CAST(row_number() OVER (ORDER BY uploaded_at, sha256) AS INTEGER) AS rank, sha256, filename, patient_id,
       timezone('UTC', uploaded_at) AS uploaded_at
FROM report_store WHERE parsed_at IS NULL
ORDER BY uploaded_at, sha256
LIMIT 500
