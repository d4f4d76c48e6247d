-- uses: current_edges
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY repo_id) AS size
    FROM (SELECT DISTINCT repo_id, dependency_id FROM current_edges)
    QUALIFY size >= 10
)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.dependency_id = b.dependency_id AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
