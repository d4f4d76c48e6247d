-- uses: bronze_documents
-- The component lines that may enter silver.
SELECT line_id, load_id, lower(doc ->> 'id') AS id, doc ->> 'purl' AS purl, doc ->> 'name' AS name,
       doc ->> 'ecosystem' AS ecosystem, doc ->> 'github_url' AS github_url,
       try_cast(doc ->> 'last_update' AS TIMESTAMPTZ) AS last_update
FROM bronze_documents
WHERE folder = 'components' AND regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
  AND purl IS NOT NULL AND name IS NOT NULL AND ecosystem IS NOT NULL
  AND last_update IS NOT NULL AND (doc ->> 'last_update') LIKE '____-__-__T%'
