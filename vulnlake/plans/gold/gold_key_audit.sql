-- uses: dim_repository, dim_dependency, dim_advisory, dim_date, fact_vulnerability_scan
WITH partners AS (
    SELECT dimension, key, count(*) AS n
    FROM (SELECT 'dim_repository' AS dimension, repo_id AS key FROM dim_repository
          UNION ALL SELECT 'dim_dependency', unique_id::VARCHAR FROM dim_dependency
          UNION ALL SELECT 'dim_advisory', advisory_id FROM dim_advisory
          UNION ALL SELECT 'dim_date', date_id::VARCHAR FROM dim_date)
    GROUP BY ALL
),
fact_keys AS (
    SELECT unnest(['dim_repository', 'dim_dependency', 'dim_advisory', 'dim_date']) AS dimension,
           unnest([repo_id, dependency_key::VARCHAR, advisory_id, date_id::VARCHAR]) AS key
    FROM fact_vulnerability_scan
),
joined AS (SELECT * FROM fact_keys LEFT JOIN partners USING (dimension, key)),
unused AS (SELECT * FROM partners ANTI JOIN fact_keys USING (dimension, key))
SELECT d AS dimension,
       (SELECT count(*) FROM joined j WHERE j.dimension = d AND n IS NULL) AS unmatched_findings,
       (SELECT count(*) FROM joined j WHERE j.dimension = d AND n > 1) AS multiplied_findings,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM joined j WHERE j.dimension = d) AS joined_rows,
       (SELECT count(*) FROM partners p WHERE p.dimension = d AND n > 1) AS repeated_keys,
       (SELECT count(*) FROM unused u WHERE u.dimension = d) AS unused_keys
FROM unnest(['dim_repository', 'dim_dependency', 'dim_advisory', 'dim_date']) AS names (d)
