-- uses: crawl_reach, latest_snapshots, snapshot_vertices
SELECT request_id, id, purl, name, ecosystem, github_url, last_update
FROM crawl_reach JOIN latest_snapshots USING (repository) JOIN snapshot_vertices USING (snapshot_id)
