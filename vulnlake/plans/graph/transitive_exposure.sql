-- uses: crawl_reach, latest_snapshots, successful_entries, labelled_revisions, ecosystem_aliases
SELECT request_id, ghsa_id AS advisory_id, severity_label, count(DISTINCT r.repository) AS repositories,
       min(depth) AS min_depth, first(r.repository ORDER BY depth, r.repository) AS nearest_repository
FROM crawl_reach r
JOIN latest_snapshots USING (repository)
JOIN successful_entries USING (snapshot_id)
JOIN (advisories_vulnerabilities LEFT JOIN ecosystem_aliases USING (package__ecosystem))
    ON name = package__name AND ecosystem IN (package__ecosystem, also_known_as)
JOIN labelled_revisions ON _row_id = _parent_id AND is_latest AND withdrawn_at IS NULL
GROUP BY ALL
