-- uses: feed_outcomes
SELECT run_at, page_id, position, ghsa_id, updated_at AS updated, cursor_before
FROM feed_outcomes
WHERE outcome = 'loaded'
