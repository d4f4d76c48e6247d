-- uses: edges_with_packages
SELECT DISTINCT child_id AS dependency_id, name, version, ecosystem FROM edges_with_packages
