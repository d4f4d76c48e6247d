-- uses: open_findings, warehouse_repository_links
WITH RECURSIVE paths (repo_id, path) USING KEY (repo_id) AS (
    SELECT DISTINCT repo_id, [repo_id] FROM open_findings WHERE severity_label = 'critical'
    UNION ALL
    SELECT src_id, list_prepend(src_id, min(path))
    FROM paths JOIN warehouse_repository_links ON dst_id = repo_id
    WHERE src_id NOT IN (SELECT repo_id FROM recurring.paths)
    GROUP BY src_id
)
SELECT repo_id, (len(path) - 1)::INT AS hops, path[-1] AS target_id, path FROM paths
