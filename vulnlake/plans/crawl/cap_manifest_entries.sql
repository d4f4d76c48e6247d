-- uses: successful_entries
WITH sizes AS (
    SELECT snapshot_id, coalesce(len(data.repository.dependencyGraphManifests.nodes), 0)::INT AS manifests,
           data.repository.dependencyGraphManifests.nodes AS nodes
    FROM dependency_snapshots
    WHERE errors IS NULL
),
counts AS (
    SELECT snapshot_id, count(*) AS total,
           count(*) FILTER (manifest_no < 100 AND entry_no < 100) AS kept,
           max([manifest_no, entry_no]) FILTER (manifest_no < 100 AND entry_no < 100) AS last
    FROM successful_entries
    GROUP BY ALL
)
SELECT snapshot_id, manifests, coalesce(total, 0)::INT AS entries,
       least(manifests, 100) AS kept_manifests, coalesce(kept, 0)::INT AS kept_entries,
       nodes[last[1] + 1].dependencies.nodes[last[2] + 1].packageName AS last_kept_package,
       manifests > 100 OR kept_entries < entries AS truncated
FROM sizes LEFT JOIN counts USING (snapshot_id)
