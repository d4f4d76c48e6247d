-- uses: successful_snapshots, successful_entries
SELECT snapshot_id, count(entry_no) + 1 AS vertices, count(entry_no) AS edges
FROM successful_snapshots LEFT JOIN successful_entries USING (snapshot_id)
GROUP BY snapshot_id
