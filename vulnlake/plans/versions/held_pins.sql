-- uses: edge_matches, version_pins, range_comparisons
-- The pins and ranges that meet in a match, where the range holds the pin.
SELECT version, vulnerable_version_range
FROM (SELECT DISTINCT version, vulnerable_version_range FROM edge_matches)
JOIN version_pins USING (version)
JOIN range_comparisons ON text = vulnerable_version_range
GROUP BY ALL
HAVING bool_and(CASE WHEN pin < bound THEN takes_lower WHEN pin = bound THEN takes_equal ELSE takes_higher END)
