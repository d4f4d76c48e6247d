-- uses: feed_records, unnest_advisory_lists, ecosystem_aliases, current_edges
SELECT DISTINCT repo_id, r.ghsa_id AS advisory_id
FROM feed_records r
JOIN unnest_advisory_lists ON _parent_id = _row_id
LEFT JOIN ecosystem_aliases USING (package__ecosystem)
JOIN (SELECT DISTINCT id, name, ecosystem FROM components)
    ON name = package__name AND ecosystem IN (package__ecosystem, also_known_as)
JOIN current_edges ON dependency_id = id
WHERE r.ghsa_id IS NOT NULL AND NOT is_withdrawn AND lower(severity) IN ('high', 'critical')
