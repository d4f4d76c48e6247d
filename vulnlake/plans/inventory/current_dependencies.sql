-- uses: current_edges
SELECT repo_id, dependency_id, scanned_on, list_sort(list_distinct(list(version))) AS versions,
       count(DISTINCT version) > 1 AS is_conflicting, min(depth) AS min_depth,
       (SELECT min(detected_at) FROM dependency_relations WHERE parent_id = repo_id AND child_id = dependency_id)
           AS first_seen
FROM current_edges
GROUP BY repo_id, dependency_id, scanned_on
