-- uses: crawl_reach, latest_snapshots, snapshot_edges
SELECT request_id, parent_id, child_id, version, crawl_reach.depth, detected_at
FROM crawl_reach JOIN latest_snapshots USING (repository) JOIN snapshot_edges USING (snapshot_id)
