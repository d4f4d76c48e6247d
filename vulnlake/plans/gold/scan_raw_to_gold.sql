-- uses: crawl_dependency_graph, crawl_components, loaded_feed_entries
SELECT parent_id AS repo_id, advisory_id, severity_label,
       (SELECT min(c.name) FROM crawl_components c WHERE c.id = parent_id) AS repo_name,
       count(*) AS findings, sum(has_patch)::BIGINT AS patched_findings, max(cvss__score) AS max_score
FROM crawl_dependency_graph
JOIN (SELECT DISTINCT id, name, ecosystem FROM crawl_components) ON id = child_id
JOIN loaded_feed_entries ON name = package__name AND ecosystem IN (package__ecosystem, also_known_as)
GROUP BY parent_id, advisory_id, severity_label
