-- uses: successful_entries, purl_ids
SELECT snapshot_id, id, purl, name, ecosystem, github_url, fetched_at AS last_update
FROM successful_entries JOIN purl_ids USING (purl)
