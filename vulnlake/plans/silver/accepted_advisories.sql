-- uses: bronze_documents
-- The advisory lines that may enter silver.
SELECT line_id, doc ->> '_row_id' AS _row_id, doc ->> 'ghsa_id' AS ghsa_id, doc ->> 'cve_id' AS cve_id,
       doc ->> 'severity' AS severity, doc ->> 'summary' AS summary,
       try_cast(doc ->> 'cvss__score' AS DOUBLE) AS cvss__score,
       try_cast(doc ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at
FROM bronze_documents
WHERE folder = 'advisories' AND _row_id IS NOT NULL AND ghsa_id IS NOT NULL AND summary IS NOT NULL
  AND updated_at IS NOT NULL AND (doc ->> 'updated_at') LIKE '____-__-__T%'
