-- uses: current_edges
WITH purls AS (SELECT id, min(purl) AS purl FROM components GROUP BY id)
SELECT repo_id, own.purl AS repo_purl, scanned_on,
       list_sort(list_distinct(list(p.purl || coalesce('@' || nullif(version, ''), '')))) AS packages,
       count(DISTINCT dependency_id) FILTER (p.id IS NULL) AS unresolved
FROM current_edges LEFT JOIN purls own ON own.id = repo_id LEFT JOIN purls p ON p.id = dependency_id
GROUP BY ALL
