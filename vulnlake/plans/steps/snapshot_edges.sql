-- uses: successful_entries, purl_ids
SELECT snapshot_id, parent.id AS parent_id, child.id AS child_id, version, 1 AS depth, fetched_at AS detected_at
FROM successful_entries e
JOIN purl_ids parent ON parent.purl = 'pkg:github/' || repository
JOIN purl_ids child ON child.purl = e.purl
