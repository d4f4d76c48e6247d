-- Every plain version that occurs in any text, as written and padded to four numbers.
WITH texts AS (
    SELECT replace(version, ' ', '') AS text FROM dependency_relations
    UNION SELECT replace(vulnerable_version_range, ' ', '') FROM advisories_vulnerabilities
    UNION SELECT replace(first_patched_version, ' ', '') FROM advisories_vulnerabilities
)
SELECT DISTINCT plain, string_split(plain, '.')::BIGINT[] AS written, list_resize(written, 4, 0) AS numbers
FROM (SELECT unnest(regexp_extract_all(text, '[0-9]{1,9}(\.[0-9]{1,9}){0,3}')) AS plain FROM texts)
