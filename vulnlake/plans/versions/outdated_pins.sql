-- uses: current_edges, version_pins
WITH known AS (
    SELECT DISTINCT child_id, pin AS higher FROM dependency_relations JOIN version_pins USING (version)
)
SELECT repo_id, dependency_id, version, array_to_string(max(higher), '.') AS newest_version,
       count(*) AS versions_behind, (max(higher)[1] - pin[1])::INT AS majors_behind
FROM (SELECT DISTINCT repo_id, dependency_id, version FROM current_edges)
JOIN version_pins USING (version)
JOIN known ON child_id = dependency_id AND higher > pin
GROUP BY repo_id, dependency_id, version, pin
