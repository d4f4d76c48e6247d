-- uses: successful_snapshots, purl_ids
SELECT snapshot_id, id, purl, repo AS name, 'github' AS ecosystem,
       'https://github.com/' || owner || '/' || repo AS github_url, fetched_at AS last_update
FROM successful_snapshots JOIN purl_ids ON purl = 'pkg:github/' || owner || '/' || repo
