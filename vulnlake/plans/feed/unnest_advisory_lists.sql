-- uses: feed_records
WITH elements AS (
    SELECT page_id, position, list_name, (generate_subscripts(items, 1) - 1)::INT AS list_index,
           _row_id AS _parent_id, ghsa_id, unnest(items) AS item
    FROM (SELECT *, 'cwes' AS list_name, cwes AS items FROM feed_records
          UNION ALL
          SELECT *, 'vulnerabilities', vulnerabilities FROM feed_records)
)
SELECT * EXCLUDE (item), item ->> 'cwe_id' AS cwe_id FROM elements WHERE list_name = 'cwes'
UNION ALL BY NAME
SELECT * EXCLUDE (item), item ->> '$.package.ecosystem' AS package__ecosystem,
       item ->> '$.package.name' AS package__name, item ->> 'first_patched_version' AS first_patched_version,
       item ->> 'vulnerable_version_range' AS vulnerable_version_range
FROM elements
WHERE list_name = 'vulnerabilities'
