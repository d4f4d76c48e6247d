SELECT snapshot_id, owner, repo, fetched_at FROM dependency_snapshots WHERE errors IS NULL
