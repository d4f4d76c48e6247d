-- uses: all_findings
SELECT grouping(month, ecosystem, severity_label)::INT AS rolled_up, month, ecosystem, severity_label,
       count(*) AS findings, count(DISTINCT repo_id) AS repositories, count(DISTINCT advisory_id) AS advisories,
       avg(has_patch) AS patch_share
FROM (SELECT *, date_id // 100 AS month FROM all_findings)
GROUP BY CUBE (month, ecosystem, severity_label)
HAVING count(*) > 0
