-- uses: open_matches, version_pins, held_pins, range_comparisons
SELECT repo_id, dependency_id, m.version, advisory_id, severity_label,
       CASE WHEN count(pin) = 0 THEN 'unpinned'
            WHEN count(h.version) > 0 THEN 'affected'
            WHEN count(text) < count(*) THEN 'unreadable_range'
            ELSE 'safe' END AS verdict
FROM open_matches m
LEFT JOIN version_pins p ON p.version = m.version
LEFT JOIN held_pins h ON h.version = m.version AND h.vulnerable_version_range = m.vulnerable_version_range
LEFT JOIN (SELECT DISTINCT text FROM range_comparisons) ON text = m.vulnerable_version_range
GROUP BY ALL
