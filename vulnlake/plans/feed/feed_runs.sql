-- uses: feed_pages, feed_records
-- Each run with the cursor around it, followed from one run to the next.
WITH RECURSIVE runs AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_no,
           count(*) AS pages, count(*) FILTER (records IS NULL) AS bad_pages
    FROM feed_pages
    GROUP BY run_at
),
cursors AS (
    SELECT 0::BIGINT AS run_no, NULL::TIMESTAMPTZ AS cursor_before,
           TIMESTAMPTZ '2026-01-01 00:00:00Z' AS cursor_after
    UNION ALL
    SELECT runs.run_no, cursor_after,
           coalesce((SELECT max(updated_at) FROM feed_records r
                     WHERE r.run_at = runs.run_at AND bad_pages = 0 AND updated_at >= cursor_after), cursor_after)
    FROM cursors JOIN runs ON runs.run_no = cursors.run_no + 1
)
SELECT * EXCLUDE (run_no) FROM runs JOIN cursors USING (run_no)
