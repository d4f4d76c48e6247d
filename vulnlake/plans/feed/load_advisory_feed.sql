-- uses: feed_outcomes
SELECT page_id, position, run_at, _row_id, ghsa_id, cve_id, severity, summary, cvss__score, updated_at,
       len(cwes)::INT AS cwe_count, len(vulnerabilities)::INT AS vulnerability_count
FROM feed_outcomes
WHERE outcome = 'loaded'
