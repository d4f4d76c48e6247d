-- uses: edge_matches, held_pins, scan_sequence
WITH exposed AS (
    SELECT DISTINCT parent_id AS repo_id, scanned_on, advisory_id
    FROM edge_matches JOIN held_pins USING (version, vulnerable_version_range)
    WHERE is_live
),
marked AS (
    SELECT *, coalesce(lag(scanned_on) OVER (PARTITION BY repo_id, advisory_id ORDER BY scanned_on) <> previous_on,
                       true) AS opens
    FROM exposed JOIN scan_sequence USING (repo_id, scanned_on)
),
episodes AS (
    SELECT *, max(scanned_on) FILTER (opens) OVER (PARTITION BY repo_id, advisory_id ORDER BY scanned_on) AS opened_on
    FROM marked
)
SELECT repo_id, advisory_id, opened_on, max(scanned_on) AS last_seen_on, count(*) AS scans,
       last(next_on ORDER BY scanned_on) AS closed_on, (closed_on - opened_on)::INT AS days_to_close
FROM episodes
GROUP BY repo_id, advisory_id, opened_on
