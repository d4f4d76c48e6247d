-- uses: open_findings, warehouse_repository_links
WITH RECURSIVE hit (advisory_id, severity_label, repo_id, hops) AS (
    SELECT advisory_id, severity_label, repo_id, 0 FROM open_findings
    UNION
    SELECT advisory_id, severity_label, src_id, hops + 1
    FROM hit JOIN warehouse_repository_links ON dst_id = repo_id
    WHERE hops < 2
)
SELECT advisory_id, severity_label, count(*) FILTER (distance = 0) AS direct,
       count(*) FILTER (distance = 1) AS one_hop, count(*) FILTER (distance = 2) AS two_hops, count(*) AS total
FROM (SELECT advisory_id, severity_label, repo_id, min(hops) AS distance FROM hit GROUP BY ALL)
GROUP BY ALL
