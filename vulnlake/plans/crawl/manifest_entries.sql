-- uses: successful_entries
SELECT * EXCLUDE (repository, fetched_at, source) FROM successful_entries
