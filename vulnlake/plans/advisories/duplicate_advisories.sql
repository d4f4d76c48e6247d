-- uses: labelled_revisions
SELECT cve_id, list(ghsa_id ORDER BY ghsa_id) AS advisory_ids, count(withdrawn_at) AS withdrawn,
       count(DISTINCT severity_label) > 1 AS severities_differ, max(cvss__score) AS max_score
FROM labelled_revisions
WHERE is_latest AND cve_id <> ''
GROUP BY cve_id
HAVING count(*) > 1
