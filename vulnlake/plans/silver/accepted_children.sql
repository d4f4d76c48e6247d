-- uses: bronze_documents
-- The lines of both advisory child tables that may enter silver.
SELECT line_id, folder, doc, doc ->> '_parent_id' AS _parent_id
FROM bronze_documents
WHERE folder IN ('advisories_cwes', 'advisories_vulnerabilities') AND _parent_id IS NOT NULL
