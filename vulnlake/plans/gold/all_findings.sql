-- uses: edge_matches
-- The fact, followed by columns that the reports group by.
SELECT md5_number_upper(parent_id || child_id || internal_id)::DECIMAL(20, 0) AS scan_id,
       strftime(detected_at, '%Y%m%d')::INT AS date_id, lower(parent_id) AS repo_id,
       md5_number_upper(child_id || coalesce(version, ''))::DECIMAL(20, 0) AS dependency_key,
       advisory_id, severity_label, severity_score, 1 AS is_vulnerable,
       (first_patched_version IS NOT NULL)::INT AS has_patch, date_trunc('millisecond', detected_at) AS detected_at,
       scanned_on, name, ecosystem, internal_id, severity_rank, updated_at
FROM edge_matches
WHERE regexp_full_match(parent_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
