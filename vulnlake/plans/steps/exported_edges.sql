SELECT parent_id, child_id, version, depth, detected_at FROM dependency_relations
