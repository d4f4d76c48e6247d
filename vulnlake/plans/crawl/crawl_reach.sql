-- uses: repository_links, latest_snapshots
WITH RECURSIVE walk AS (
    SELECT request_id, owner || '/' || repo AS repository, 1 AS depth, coalesce(max_depth, 2) AS bound
    FROM crawl_requests
    UNION
    SELECT request_id, dst, depth + 1, bound
    FROM walk JOIN repository_links ON src = repository
    WHERE depth < bound
)
SELECT request_id, repository, min(depth) AS depth,
       CASE WHEN repository IN (SELECT repository FROM latest_snapshots) THEN 'fetched'
            WHEN repository IN (SELECT owner || '/' || repo FROM dependency_snapshots) THEN 'failed'
            ELSE 'missing' END AS status
FROM walk
GROUP BY request_id, repository
