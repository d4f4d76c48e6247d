-- uses: successful_entries
SELECT lower(string_split(coalesce(manifest, ''), '/')[-1]) AS file_name, count(*) AS entries,
       count(DISTINCT (snapshot_id, manifest_no)) AS manifests,
       count(DISTINCT repository) AS repositories, count(DISTINCT name) AS packages
FROM successful_entries
WHERE ecosystem = 'unknown'
GROUP BY ALL
