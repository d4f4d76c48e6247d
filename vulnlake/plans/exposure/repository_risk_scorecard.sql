-- uses: open_findings, current_edges
WITH scans AS (
    SELECT repo_id, scanned_on AS last_scanned_on, count(DISTINCT dependency_id) AS packages
    FROM current_edges
    GROUP BY ALL
),
cards AS (
    SELECT repo_id, last_scanned_on, packages, count(DISTINCT dependency_id) AS exposed_packages,
           count(DISTINCT advisory_id) FILTER (severity_label = 'critical') AS critical,
           count(DISTINCT advisory_id) FILTER (severity_label = 'high') AS high,
           count(DISTINCT advisory_id) FILTER (severity_label = 'moderate') AS moderate,
           count(DISTINCT advisory_id) FILTER (severity_label = 'low') AS low,
           count(DISTINCT advisory_id) FILTER (NOT patch_available) AS unpatched,
           max(severity_score) AS max_score
    FROM scans LEFT JOIN open_findings USING (repo_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY critical DESC, high DESC, moderate DESC, low DESC) AS risk_rank FROM cards
