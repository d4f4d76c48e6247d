-- uses: repository_links
WITH RECURSIVE walk (seed, vertex, depth) AS (
    SELECT owner || '/' || repo, owner || '/' || repo, 1 FROM crawl_requests
    UNION
    SELECT seed, dst, depth + 1 FROM walk JOIN repository_links ON src = vertex WHERE depth < 3
)
SELECT seed, vertex, min(depth) AS depth FROM walk GROUP BY ALL
