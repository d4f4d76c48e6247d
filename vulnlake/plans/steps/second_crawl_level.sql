-- uses: repository_links
SELECT DISTINCT src AS seed, dst AS vertex, 2 AS depth
FROM crawl_requests JOIN repository_links ON src = owner || '/' || repo
WHERE src <> dst
