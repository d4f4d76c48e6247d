-- uses: edge_matches, current_edges
-- The matches of current edges with revisions in force.
SELECT * RENAME (parent_id AS repo_id, child_id AS dependency_id)
FROM edge_matches m
WHERE is_live AND EXISTS (SELECT 1 FROM current_edges c WHERE c.repo_id = m.parent_id AND c.scanned_on = m.scanned_on)
