-- uses: all_findings
SELECT * EXCLUDE (scanned_on, name, ecosystem, internal_id, severity_rank, updated_at) FROM all_findings
