-- uses: feed_records, feed_runs, feed_contents, feed_outcomes
SELECT page_id, position, run_at, _row_id, ghsa_id, cve_id, severity, summary, cvss__score, updated_at,
       len(cwes)::INT AS cwe_count, len(vulnerabilities)::INT AS vulnerability_count,
       count(*) OVER (PARTITION BY content) AS copies,
       CASE WHEN bad_pages > 0 THEN 'failed_run' ELSE 'late' END AS reason
FROM feed_records JOIN feed_runs USING (run_at) JOIN feed_contents USING (_row_id)
ANTI JOIN (SELECT content FROM feed_outcomes JOIN feed_contents USING (_row_id) WHERE outcome = 'loaded')
    USING (content)
ANTI JOIN (SELECT ghsa_id, updated_at FROM advisories) USING (ghsa_id, updated_at)
WHERE updated_at >= TIMESTAMPTZ '2026-01-01 00:00:00Z'
QUALIFY row_number() OVER (PARTITION BY content ORDER BY run_at, page_id, position) = 1
