-- uses: all_findings
SELECT coalesce(w.cwe_id, 'none') AS cwe_id, count(*) AS findings,
       count(*) FILTER (severity_rank >= 3) AS severe_findings, count(DISTINCT repo_id) AS repositories,
       count(DISTINCT advisory_id) AS advisories, max(severity_score) AS max_score
FROM all_findings
LEFT JOIN (SELECT DISTINCT * FROM advisories_cwes WHERE cwe_id IS NOT NULL) w ON _parent_id = internal_id
GROUP BY 1
