WITH usage AS (
    SELECT *, min(month) OVER (PARTITION BY parent_id, child_id) AS first_month
    FROM (SELECT DISTINCT parent_id, child_id, strftime(detected_at, '%Y%m')::INT AS month FROM dependency_relations)
)
SELECT child_id AS dependency_id, month, count(*) AS repositories,
       count(*) / (SELECT count(DISTINCT parent_id) FROM usage u WHERE u.month = usage.month) AS share,
       count(*) FILTER (month = first_month) AS new_repositories,
       (SELECT count(DISTINCT parent_id) FROM usage u WHERE u.child_id = usage.child_id AND u.month <= usage.month)
           AS total_repositories
FROM usage
GROUP BY child_id, month
