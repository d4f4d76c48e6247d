SELECT snapshot_id, fetched_at AS observed_at FROM dependency_snapshots WHERE errors IS NULL
