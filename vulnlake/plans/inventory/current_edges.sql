-- The edges on their repository's last day.
SELECT parent_id AS repo_id, child_id AS dependency_id, version, depth, detected_at::DATE AS scanned_on
FROM dependency_relations
QUALIFY scanned_on = max(detected_at::DATE) OVER (PARTITION BY parent_id)
