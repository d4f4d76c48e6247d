-- uses: feed_runs, feed_outcomes
SELECT r.*, count(*) FILTER (outcome = 'undated') AS undated, count(*) FILTER (outcome = 'late') AS late,
       count(*) FILTER (outcome = 'already_seen') AS already_seen, count(*) FILTER (outcome = 'loaded') AS loaded
FROM feed_runs r LEFT JOIN feed_outcomes USING (run_at)
GROUP BY ALL
