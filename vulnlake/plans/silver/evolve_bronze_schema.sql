-- uses: bronze_documents
WITH fields AS (
    SELECT folder, landed_at, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(member.type)
                ELSE 'number' END AS kind
    FROM bronze_documents, json_each(doc) AS member
    WHERE member.type <> 'NULL'
)
SELECT folder, field, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds,
       min(landed_at) AS first_landed_at, count(*) AS filled_rows,
       (SELECT count(*) FROM bronze_documents d WHERE d.folder = fields.folder) - count(*) AS null_rows
FROM fields
GROUP BY folder, field
