-- uses: affected_packages, labelled_revisions
-- Each edge with every advisory entry that names its package.
SELECT e.*, e.detected_at::DATE AS scanned_on, p.* EXCLUDE (dependency_id),
       ghsa_id AS advisory_id, severity_label, severity_rank, cvss__score AS severity_score,
       updated_at, withdrawn_at, is_latest AND withdrawn_at IS NULL AS is_live
FROM dependency_relations e
JOIN affected_packages p ON p.dependency_id = e.child_id
JOIN labelled_revisions ON _row_id = internal_id
