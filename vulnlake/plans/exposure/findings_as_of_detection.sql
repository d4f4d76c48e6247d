-- uses: edge_matches
SELECT DISTINCT parent_id AS repo_id, child_id AS dependency_id, scanned_on, internal_id, advisory_id, severity_label
FROM edge_matches m
WHERE updated_at <= detected_at AND withdrawn_at IS NULL
  AND NOT EXISTS (
      SELECT 1 FROM advisories newer
      WHERE newer.ghsa_id = m.advisory_id AND newer.updated_at <= m.detected_at
        AND (newer.updated_at, newer._row_id) > (m.updated_at, m.internal_id))
