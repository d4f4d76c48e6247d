-- uses: scan_sequence
WITH sets AS (
    SELECT parent_id AS repo_id, detected_at::DATE AS day, child_id AS dependency_id,
           list_sort(list_distinct(list(coalesce(version, '')))) AS versions
    FROM dependency_relations
    GROUP BY ALL
),
sides AS (
    SELECT repo_id, scanned_on, dependency_id, previous_on, day, versions
    FROM scan_sequence JOIN sets USING (repo_id)
    WHERE previous_on IS NOT NULL
)
SELECT repo_id, scanned_on, dependency_id, previous_on,
       CASE WHEN was.versions IS NULL THEN 'added' WHEN now.versions IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       coalesce(was.versions, []) AS old_versions, coalesce(now.versions, []) AS new_versions
FROM (SELECT * FROM sides WHERE day = previous_on) was
FULL JOIN (SELECT * FROM sides WHERE day = scanned_on) now USING (repo_id, scanned_on, dependency_id, previous_on)
WHERE was.versions IS DISTINCT FROM now.versions
