WITH marked AS (
    SELECT *, detected_at - lag(detected_at) OVER (PARTITION BY parent_id ORDER BY detected_at) AS pause
    FROM dependency_relations
),
sessions AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER (PARTITION BY parent_id ORDER BY detected_at) AS visit
    FROM marked
)
SELECT parent_id AS repo_id, min(detected_at) AS started_at, max(detected_at) AS ended_at,
       count(*) AS edges, min(depth) AS min_depth
FROM sessions
GROUP BY parent_id, visit
