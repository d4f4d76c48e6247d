SELECT date_trunc('hour', detected_at) AS hour_start, depth, count(*) AS edges,
       count(*) FILTER (coalesce(version, '') = '') AS unversioned, count(DISTINCT parent_id) AS repositories
FROM dependency_relations
GROUP BY ALL
