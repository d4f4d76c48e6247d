SELECT parent_id, child_id, version, min(detected_at) AS first_seen, max(detected_at) AS last_seen,
       min(depth) AS min_depth, count(*) AS sightings
FROM dependency_relations
GROUP BY ALL
