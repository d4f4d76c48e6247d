-- uses: dim_dependency
SELECT parent_id AS repo_id, detected_at, d.*
FROM dependency_relations e
JOIN dim_dependency d ON dependency_id = child_id AND d.version IS NOT DISTINCT FROM e.version
