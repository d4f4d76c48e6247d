-- uses: bronze_documents
-- The edge lines that may enter silver.
SELECT line_id, load_id, doc ->> 'parent_id' AS parent_id, doc ->> 'child_id' AS child_id,
       doc ->> 'version' AS version, try_cast(doc ->> 'depth' AS INT) AS depth,
       try_cast(doc ->> 'detected_at' AS TIMESTAMPTZ) AS detected_at
FROM bronze_documents
WHERE folder = 'dependency_relations' AND parent_id IS NOT NULL AND child_id IS NOT NULL
  AND depth IS NOT NULL AND json_type(doc, '$.depth') IN ('BIGINT', 'UBIGINT')
  AND detected_at IS NOT NULL AND (doc ->> 'detected_at') LIKE '____-__-__T%'
