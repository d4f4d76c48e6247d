SELECT _parent_id AS internal_id, coalesce(list(cwe_id ORDER BY cwe_id) FILTER (cwe_id IS NOT NULL), []) AS cwe_list
FROM advisories_cwes
GROUP BY _parent_id
