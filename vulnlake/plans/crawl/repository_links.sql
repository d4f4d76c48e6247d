-- uses: successful_entries, latest_snapshots
SELECT repository AS src, source AS dst, count(*) AS entries
FROM successful_entries SEMI JOIN latest_snapshots USING (snapshot_id)
WHERE source IS NOT NULL
GROUP BY ALL
