-- The latest successful snapshot of each repository.
SELECT snapshot_id, owner || '/' || repo AS repository, fetched_at
FROM dependency_snapshots
WHERE errors IS NULL
QUALIFY row_number() OVER (PARTITION BY owner || '/' || repo ORDER BY fetched_at DESC, snapshot_id DESC) = 1
