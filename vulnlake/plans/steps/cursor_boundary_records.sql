-- uses: feed_outcomes
SELECT run_at, page_id, position, ghsa_id, updated_at AS updated, outcome
FROM feed_outcomes
WHERE updated_at = cursor_before
