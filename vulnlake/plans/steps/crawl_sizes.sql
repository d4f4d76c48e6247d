-- uses: crawl_reach, latest_snapshots, routed_row_counts
SELECT request_id, sum(vertices)::BIGINT AS vertices, sum(edges)::BIGINT AS edges
FROM crawl_reach JOIN latest_snapshots USING (repository) JOIN routed_row_counts USING (snapshot_id)
GROUP BY request_id
