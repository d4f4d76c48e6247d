-- uses: current_edges
WITH sources AS (
    SELECT id AS dependency_id, first(github_url ORDER BY last_update DESC, github_url DESC) AS github_url
    FROM components
    WHERE github_url IS NOT NULL
    GROUP BY id
)
SELECT repo_id AS src_id, id AS dst_id, count(DISTINCT dependency_id) AS packages
FROM current_edges
JOIN sources USING (dependency_id)
JOIN (SELECT DISTINCT id, github_url FROM components WHERE ecosystem = 'github') USING (github_url)
GROUP BY ALL
