-- uses: read_dependency_responses
WITH attempts AS (
    SELECT fetched_at::DATE AS fetched_on, r.owner || '/' || r.repo AS repository,
           status IN ('ok', 'no_repository') AS usable,
           rank() OVER (PARTITION BY fetched_at::DATE, r.owner || '/' || r.repo ORDER BY fetched_at) AS attempt
    FROM dependency_responses r JOIN read_dependency_responses USING (response_id)
)
SELECT fetched_on, count(*) AS attempts,
       count(DISTINCT repository) FILTER (usable AND attempt = 1) AS fetched_at_once,
       count(DISTINCT repository) FILTER (usable) - fetched_at_once AS recovered,
       count(DISTINCT repository) - fetched_at_once - recovered AS lost
FROM attempts
GROUP BY fetched_on
