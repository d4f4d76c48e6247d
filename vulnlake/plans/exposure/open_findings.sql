-- uses: open_matches
SELECT repo_id, dependency_id, version, advisory_id, severity_label, severity_score,
       count(first_patched_version) > 0 AS patch_available
FROM open_matches
GROUP BY ALL
