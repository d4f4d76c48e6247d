WITH manifests AS (
    SELECT snapshot_id, generate_subscripts(data.repository.dependencyGraphManifests.nodes, 1) - 1 AS manifest_no,
           unnest(data.repository.dependencyGraphManifests.nodes) AS m
    FROM dependency_snapshots
),
entries AS (
    SELECT snapshot_id || '/manifests/' || manifest_no AS _parent_id,
           (generate_subscripts(m.dependencies.nodes, 1) - 1)::INT AS list_index, unnest(m.dependencies.nodes) AS e
    FROM manifests
)
SELECT _parent_id, list_index, _parent_id || '/dependencies__nodes/' || list_index AS _row_id,
       e.packageName, e.requirements, e.hasDependencies,
       e.repository.name AS repository__name, e.repository.owner.login AS repository__owner__login
FROM entries
