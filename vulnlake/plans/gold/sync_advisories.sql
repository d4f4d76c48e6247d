-- uses: fact_vulnerability_scan, edges_with_packages, loaded_feed_entries
SELECT *, false AS is_new FROM fact_vulnerability_scan
UNION ALL
SELECT md5_number_upper(parent_id || child_id || _row_id)::DECIMAL(20, 0), strftime(detected_at, '%Y%m%d')::INT,
       lower(parent_id), md5_number_upper(child_id || coalesce(version, ''))::DECIMAL(20, 0),
       advisory_id, severity_label, cvss__score, 1, has_patch, date_trunc('millisecond', detected_at), true
FROM edges_with_packages
JOIN loaded_feed_entries ON name = package__name AND ecosystem IN (package__ecosystem, also_known_as)
WHERE regexp_full_match(parent_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
