SELECT child_id, parent_id, version, depth, detected_at, name, ecosystem
FROM dependency_relations JOIN (SELECT DISTINCT id, name, ecosystem FROM components) ON id = child_id
