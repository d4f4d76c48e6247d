-- uses: labelled_revisions
SELECT _row_id AS internal_id, ghsa_id AS advisory_id, cve_id, severity_label, summary, cvss__score
FROM labelled_revisions
