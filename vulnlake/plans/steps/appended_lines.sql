-- uses: accepted_lines
SELECT *, CASE table_name WHEN 'components' THEN 'id' WHEN 'dependency_relations' THEN 'parent_id,child_id'
                          WHEN 'advisories' THEN '_row_id' ELSE '_parent_id' END AS stored_by,
       true AS is_in_order
FROM accepted_lines
