-- uses: successful_entries
SELECT snapshot_id, manifest_no, entry_no, repository, manifest, name, has_dependencies, source
FROM successful_entries
