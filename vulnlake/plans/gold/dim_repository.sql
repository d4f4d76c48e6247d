SELECT DISTINCT id AS repo_id, name AS repo_name, github_url
FROM components
WHERE github_url IS NOT NULL AND id IN (SELECT parent_id FROM dependency_relations)
