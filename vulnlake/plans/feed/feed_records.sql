-- uses: feed_pages
-- Every record of every readable page.
WITH elements AS (
    SELECT page_id, run_at, (generate_subscripts(records, 1) - 1)::INT AS position, unnest(records) AS doc
    FROM feed_pages
)
SELECT *, doc ->> 'ghsa_id' AS ghsa_id, doc ->> 'cve_id' AS cve_id, doc ->> 'severity' AS severity,
       doc ->> 'summary' AS summary, try_cast(doc ->> '$.cvss.score' AS DOUBLE) AS cvss__score,
       CASE WHEN (doc ->> 'updated_at') LIKE '____-__-__T%'
            THEN try_cast(doc ->> 'updated_at' AS TIMESTAMPTZ) END AS updated_at,
       (doc ->> 'withdrawn_at') IS NOT NULL AS is_withdrawn,
       json_extract(doc, '$.cwes[*]') AS cwes, json_extract(doc, '$.vulnerabilities[*]') AS vulnerabilities,
       sha256(printf('{"run_at":"%s","page_id":%d,"position":%d}',
                     strftime(run_at, '%Y-%m-%d %H:%M:%S.%f'), page_id, position))[1:32] AS _row_id
FROM elements
