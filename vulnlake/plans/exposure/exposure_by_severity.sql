-- uses: all_findings, severity_words
SELECT label AS severity_label, label_rank AS severity_rank, count(repo_id) AS findings,
       count(*) FILTER (has_patch = 1) AS patched_findings, count(DISTINCT repo_id) AS repositories,
       count(DISTINCT advisory_id) AS advisories, max(severity_score) AS max_score
FROM severity_words LEFT JOIN all_findings f ON f.severity_label = label
WHERE word = label
GROUP BY label, label_rank
