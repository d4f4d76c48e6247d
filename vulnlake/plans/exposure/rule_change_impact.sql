-- uses: successful_entries, latest_snapshots, labelled_revisions, ecosystem_aliases
-- The CASE lists the proposed manifest path rules, in order.
WITH entries AS (
    SELECT repository, name, ecosystem AS old,
           CASE WHEN contains(lower(manifest), '.github/workflows') THEN 'githubactions'
                WHEN regexp_matches(lower(manifest), 'requirements-|poetry\.lock') THEN 'pypi'
                WHEN contains(lower(manifest), 'package-lock.json') THEN 'npm'
                WHEN contains(lower(manifest), 'build.gradle') THEN 'maven'
                WHEN contains(lower(manifest), '.gemspec') THEN 'rubygems'
                WHEN contains(lower(manifest), 'composer.lock') THEN 'packagist'
                WHEN contains(lower(manifest), 'go.sum') THEN 'golang'
                WHEN regexp_matches(lower(manifest), 'cargo\.(toml|lock)') THEN 'cargo'
                ELSE ecosystem END AS new
    FROM successful_entries SEMI JOIN latest_snapshots USING (snapshot_id)
),
pairs AS (
    SELECT repository, name, ghsa_id AS advisory_id, severity_label, old, new,
           old IN (package__ecosystem, also_known_as) AS matched_before,
           new IN (package__ecosystem, also_known_as)
               OR package__ecosystem || '>' || new IN ('go>golang', 'rust>cargo') AS matches_now
    FROM entries
    JOIN (advisories_vulnerabilities LEFT JOIN ecosystem_aliases USING (package__ecosystem)) ON name = package__name
    JOIN labelled_revisions ON _row_id = _parent_id AND is_latest AND withdrawn_at IS NULL
)
SELECT repository, name, advisory_id, severity_label,
       coalesce(list(DISTINCT old ORDER BY old) FILTER (matched_before), []) AS old_ecosystems,
       coalesce(list(DISTINCT new ORDER BY new) FILTER (matches_now), []) AS new_ecosystems,
       CASE WHEN old_ecosystems = [] THEN 'gained' WHEN new_ecosystems = [] THEN 'lost' ELSE 'kept' END AS change
FROM pairs
WHERE matched_before OR matches_now
GROUP BY repository, name, advisory_id, severity_label
