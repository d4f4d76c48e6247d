-- uses: feed_records, feed_runs, feed_contents
-- What becomes of each record of the successful runs.
SELECT r.*, cursor_before,
       CASE WHEN updated_at IS NULL THEN 'undated'
            WHEN updated_at < cursor_before THEN 'late'
            WHEN run_at > min(run_at) FILTER (updated_at >= cursor_before) OVER (PARTITION BY content)
                THEN 'already_seen'
            ELSE 'loaded' END AS outcome
FROM feed_records r JOIN feed_runs USING (run_at) JOIN feed_contents USING (_row_id)
WHERE bad_pages = 0
