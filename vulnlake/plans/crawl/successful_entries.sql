-- The entries of all successful snapshots. The CASE lists the manifest path rules, in order.
WITH manifests AS (
    SELECT snapshot_id, owner, repo, fetched_at,
           generate_subscripts(data.repository.dependencyGraphManifests.nodes, 1) - 1 AS manifest_no,
           unnest(data.repository.dependencyGraphManifests.nodes) AS m
    FROM dependency_snapshots
    WHERE errors IS NULL
),
entries AS (
    SELECT * EXCLUDE (m), m.filename AS manifest,
           generate_subscripts(m.dependencies.nodes, 1) - 1 AS entry_no,
           unnest(m.dependencies.nodes) AS e
    FROM manifests
)
SELECT snapshot_id, owner || '/' || repo AS repository, fetched_at,
       manifest_no::INT AS manifest_no, entry_no::INT AS entry_no, manifest,
       CASE WHEN regexp_matches(lower(manifest), 'requirements\.txt|pyproject|setup\.py|pipfile') THEN 'pypi'
            WHEN regexp_matches(lower(manifest), 'package\.json|yarn\.lock') THEN 'npm'
            WHEN contains(lower(manifest), 'pom.xml') THEN 'maven'
            WHEN contains(lower(manifest), 'gemfile') THEN 'rubygems'
            WHEN contains(lower(manifest), 'composer.json') THEN 'packagist'
            WHEN contains(lower(manifest), 'go.mod') THEN 'golang'
            WHEN contains(lower(manifest), '.github/workflows') THEN 'githubactions'
            ELSE 'unknown' END AS ecosystem,
       coalesce(e.packageName, 'unknown') AS name,
       'pkg:' || ecosystem || '/' || name AS purl,
       nullif(e.requirements, '') AS version,
       e.hasDependencies AS has_dependencies,
       nullif(e.repository.owner.login, '') || '/' || nullif(e.repository.name, '') AS source,
       'https://github.com/' || source AS github_url
FROM entries
