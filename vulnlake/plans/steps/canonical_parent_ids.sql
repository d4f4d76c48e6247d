SELECT parent_id, count(*) AS edges,
       CASE WHEN regexp_full_match(parent_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN lower(parent_id) END AS repo_id
FROM dependency_relations
GROUP BY parent_id
