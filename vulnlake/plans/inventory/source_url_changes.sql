WITH sightings AS (
    SELECT id, last_update, max(github_url) AS url
    FROM components
    WHERE ecosystem <> 'github' AND github_url IS NOT NULL
    GROUP BY ALL
)
SELECT id AS dependency_id, last_update AS changed_at, lag(last_update) OVER history AS previous_at,
       lag(url) OVER history AS old_url, url AS new_url
FROM sightings
WINDOW history AS (PARTITION BY id ORDER BY last_update)
QUALIFY old_url <> new_url
