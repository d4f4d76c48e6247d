-- uses: package_requirements
SELECT md5_number_upper(dependency_id || coalesce(version, ''))::DECIMAL(20, 0) AS unique_id, *
FROM package_requirements
