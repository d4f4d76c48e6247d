-- uses: all_findings
WITH packages AS (
    SELECT ecosystem, name, count(DISTINCT repo_id) AS repositories, count(DISTINCT advisory_id) AS advisories,
           count(*) AS findings, arg_max(severity_label, severity_rank) AS worst_severity
    FROM all_findings
    GROUP BY ALL
)
SELECT ecosystem, name,
       (row_number() OVER (PARTITION BY ecosystem ORDER BY repositories DESC, advisories DESC, name))::INT AS place,
       repositories, advisories, findings, worst_severity
FROM packages
QUALIFY place <= 20
