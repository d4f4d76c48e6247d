-- uses: accepted_relations, accepted_components
SELECT line_id, load_id, parent_id, child_id, version,
       (SELECT min(purl) FROM accepted_components c WHERE c.load_id = e.load_id AND id = parent_id) AS parent_purl,
       (SELECT min(purl) FROM accepted_components c WHERE c.load_id = e.load_id AND id = child_id) AS child_purl
FROM accepted_relations e
