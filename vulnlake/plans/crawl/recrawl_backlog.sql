-- uses: repository_links, latest_snapshots
WITH needed AS (
    SELECT owner || '/' || repo AS repository FROM crawl_requests UNION SELECT dst FROM repository_links
),
reasons AS (
    SELECT repository,
           CASE WHEN repository NOT IN (SELECT owner || '/' || repo FROM dependency_snapshots) THEN 'missing'
                WHEN fetched_at IS NULL THEN 'failed'
                WHEN fetched_at + INTERVAL 5 DAY < (SELECT max(fetched_at) FROM dependency_snapshots) THEN 'stale'
           END AS reason,
           fetched_at AS last_fetched_at,
           (SELECT count(*) FROM crawl_requests WHERE owner || '/' || repo = repository) AS requests,
           (SELECT count(*) FROM repository_links WHERE dst = repository AND src <> dst) AS dependents
    FROM needed LEFT JOIN latest_snapshots USING (repository)
)
SELECT * FROM reasons WHERE reason IS NOT NULL
