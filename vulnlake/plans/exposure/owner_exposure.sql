-- uses: open_findings
WITH owned AS (
    SELECT *
    FROM (SELECT DISTINCT id, regexp_extract(purl, '^pkg:github/([^/]*)', 1) AS owner
          FROM components WHERE ecosystem = 'github' AND starts_with(purl, 'pkg:github/'))
    LEFT JOIN open_findings ON repo_id = id
)
SELECT owner, count(DISTINCT id) AS repositories, count(DISTINCT repo_id) AS exposed_repositories,
       count(DISTINCT repo_id) FILTER (severity_label = 'critical') AS critical_repositories,
       count(DISTINCT advisory_id) AS advisories,
       (SELECT advisory_id FROM owned o WHERE o.owner = owned.owner AND advisory_id IS NOT NULL
        GROUP BY advisory_id ORDER BY count(DISTINCT o.id) DESC, advisory_id LIMIT 1) AS widest_advisory
FROM owned
GROUP BY owner
