-- uses: current_edges
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY dependency_id) AS users
    FROM (SELECT DISTINCT repo_id, dependency_id FROM current_edges)
)
SELECT a.dependency_id AS package_a, b.dependency_id AS package_b, count(*) AS together,
       a.users AS repositories_a, b.users AS repositories_b,
       count(*) * (SELECT count(DISTINCT repo_id) FROM members) / (a.users * b.users) AS lift
FROM members a JOIN members b ON a.repo_id = b.repo_id AND a.dependency_id < b.dependency_id
GROUP BY a.dependency_id, b.dependency_id, a.users, b.users
HAVING count(*) >= 5
