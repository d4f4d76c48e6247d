-- uses: dim_repository, dim_dependency, dim_advisory, dim_date, fact_vulnerability_scan
SELECT 'dim_repository' AS table_name, count(*) AS row_count, count(DISTINCT repo_id) AS distinct_keys
FROM dim_repository
UNION ALL SELECT 'dim_dependency', count(*), count(DISTINCT unique_id) FROM dim_dependency
UNION ALL SELECT 'dim_advisory', count(*), count(DISTINCT internal_id) FROM dim_advisory
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_id) FROM dim_date
UNION ALL SELECT 'fact_vulnerability_scan', count(*), count(DISTINCT scan_id) FROM fact_vulnerability_scan
