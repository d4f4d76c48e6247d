-- uses: load_advisory_feed, unnest_advisory_lists, severity_words, ecosystem_aliases
-- The affected-package entries of the records that the feed loads.
SELECT _row_id, r.ghsa_id AS advisory_id, coalesce(label, 'low') AS severity_label, cvss__score,
       package__name, package__ecosystem, also_known_as, (first_patched_version IS NOT NULL)::INT AS has_patch
FROM load_advisory_feed r
JOIN unnest_advisory_lists ON _parent_id = _row_id AND list_name = 'vulnerabilities'
LEFT JOIN severity_words ON word = lower(severity)
LEFT JOIN ecosystem_aliases USING (package__ecosystem)
