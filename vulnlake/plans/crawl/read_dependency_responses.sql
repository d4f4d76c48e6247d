WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM dependency_responses
),
classified AS (
    SELECT response_id, owner, repo,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'fetch_failed'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN (doc ->> '$.errors') IS NOT NULL THEN 'api_error'
                WHEN (doc ->> '$.data.repository') IS NULL THEN 'no_repository'
                ELSE 'ok' END AS status,
           CASE WHEN status IN ('ok', 'no_repository') THEN doc END AS usable
    FROM parsed
)
SELECT response_id, owner, repo, status,
       len(json_extract(usable, '$.data.repository.dependencyGraphManifests.nodes[*]'))::INT AS manifest_count,
       len(json_extract(usable, '$.data.repository.dependencyGraphManifests.nodes[*].dependencies.nodes[*]'))::INT
           AS entry_count
FROM classified
