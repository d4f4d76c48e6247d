-- uses: feed_records
SELECT run_at, page_id, position, ghsa_id, _row_id FROM feed_records
