-- uses: accepted_components, accepted_relations, accepted_advisories, accepted_children, bronze_documents
-- The lines that may enter any of the five silver tables, each with the columns of its table.
SELECT folder AS table_name, id, purl, name, ecosystem, github_url, last_update,
       parent_id, child_id, version, depth, detected_at,
       _row_id, ghsa_id, cve_id, severity, summary, cvss__score, updated_at, published_at, withdrawn_at, description,
       _parent_id, cwe_id, package__ecosystem, package__name, first_patched_version, vulnerable_version_range
FROM (
    SELECT 'components' AS folder, * FROM accepted_components
    UNION ALL BY NAME SELECT 'dependency_relations' AS folder, * FROM accepted_relations
    UNION ALL BY NAME
    SELECT folder, a.*, doc ->> 'description' AS description,
           try_cast(doc ->> 'published_at' AS TIMESTAMPTZ) AS published_at,
           try_cast(doc ->> 'withdrawn_at' AS TIMESTAMPTZ) AS withdrawn_at
    FROM accepted_advisories a JOIN bronze_documents USING (line_id)
    UNION ALL BY NAME
    SELECT folder, _parent_id, doc ->> 'cwe_id' AS cwe_id FROM accepted_children WHERE folder = 'advisories_cwes'
    UNION ALL BY NAME
    SELECT folder, _parent_id, doc ->> 'package__ecosystem' AS package__ecosystem,
           doc ->> 'package__name' AS package__name, doc ->> 'first_patched_version' AS first_patched_version,
           doc ->> 'vulnerable_version_range' AS vulnerable_version_range
    FROM accepted_children
    WHERE folder = 'advisories_vulnerabilities'
)
