SELECT DISTINCT child_id, version, md5_number_upper(child_id || coalesce(version, ''))::DECIMAL(20, 0) AS unique_id
FROM dependency_relations
