-- Each day on which a repository was scanned, with the one before and after.
SELECT *, lag(scanned_on) OVER in_order AS previous_on, lead(scanned_on) OVER in_order AS next_on
FROM (SELECT DISTINCT parent_id AS repo_id, detected_at::DATE AS scanned_on FROM dependency_relations)
WINDOW in_order AS (PARTITION BY repo_id ORDER BY scanned_on)
