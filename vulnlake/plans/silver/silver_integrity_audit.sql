-- uses: purl_ids
WITH outcomes (check_name, failed) AS (
    SELECT 'id_not_from_purl', c.id <> p.id FROM components c JOIN purl_ids p USING (purl)
    UNION ALL
    SELECT 'id_with_several_names', count(DISTINCT (name, ecosystem)) OVER (PARTITION BY id) > 1 FROM components
    UNION ALL
    SELECT 'malformed_parent', NOT regexp_full_match(parent_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    FROM dependency_relations
    UNION ALL
    SELECT 'unknown_parent', parent_id NOT IN (SELECT id FROM components) FROM dependency_relations
    UNION ALL
    SELECT 'unknown_child', child_id NOT IN (SELECT id FROM components) FROM dependency_relations
    UNION ALL
    SELECT 'repeated_edge', row_number() OVER (PARTITION BY parent_id, child_id, version, depth, detected_at) > 1
    FROM dependency_relations
    UNION ALL
    SELECT 'no_affected_package', _row_id NOT IN (SELECT _parent_id FROM advisories_vulnerabilities) FROM advisories
    UNION ALL
    SELECT 'orphan_cwe', _parent_id NOT IN (SELECT _row_id FROM advisories) FROM advisories_cwes
    UNION ALL
    SELECT 'orphan_vulnerability', _parent_id NOT IN (SELECT _row_id FROM advisories) FROM advisories_vulnerabilities
    UNION ALL
    SELECT unnest(['id_not_from_purl', 'id_with_several_names', 'malformed_parent', 'unknown_parent', 'unknown_child',
                   'repeated_edge', 'no_affected_package', 'orphan_cwe', 'orphan_vulnerability']), NULL
)
SELECT check_name, count(failed) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM outcomes
GROUP BY ALL
