-- uses: all_findings, dim_date, severity_words
WITH dated AS (
    SELECT *, min(scanned_on) OVER (PARTITION BY repo_id, severity_label) AS first_on
    FROM all_findings SEMI JOIN dim_date USING (date_id)
),
grid AS (
    SELECT full_date, label, is_weekend
    FROM dim_date, severity_words
    WHERE word = label
      AND full_date BETWEEN (SELECT min(scanned_on) FROM dated) AND (SELECT max(scanned_on) FROM dated)
)
SELECT full_date, label AS severity_label, is_weekend, count(repo_id) AS findings,
       count(DISTINCT repo_id) AS repositories,
       count(DISTINCT repo_id) FILTER (first_on = full_date) AS new_repositories,
       (sum(count(repo_id)) OVER (PARTITION BY label ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING))::BIGINT
           AS findings_7d
FROM grid LEFT JOIN dated ON scanned_on = full_date AND dated.severity_label = label
GROUP BY full_date, label, is_weekend
