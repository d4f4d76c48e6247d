-- uses: labelled_revisions
SELECT _row_id, ghsa_id, cve_id, severity, summary, cvss__score, updated_at, published_at, description
FROM labelled_revisions
WHERE is_latest AND withdrawn_at IS NULL
