-- uses: affected_packages, projected_revisions
SELECT dependency_id, internal_id, advisory_id, severity_label, cvss__score AS severity_score
FROM affected_packages JOIN projected_revisions USING (internal_id)
