-- uses: all_findings
WITH sorted AS (
    SELECT ecosystem, count(*) AS n, list(severity_score ORDER BY severity_score) AS scores
    FROM all_findings
    WHERE severity_score > 0 AND severity_score <= 10
    GROUP BY ecosystem
)
SELECT ecosystem, n AS scored_findings, scores[1 + floor((n - 1) * 5e-1)::INT] AS p50,
       scores[1 + floor((n - 1) * 9e-1)::INT] AS p90, scores[1 + floor((n - 1) * 99e-2)::INT] AS p99
FROM sorted
