-- uses: feed_records
-- What each record says, in a form that is the same for all its copies.
SELECT _row_id,
       list((node.fullkey, coalesce(try_cast(node.atom AS DOUBLE)::VARCHAR, node.atom::VARCHAR, node.type))
            ORDER BY node.fullkey) FILTER (node.type <> 'NULL') AS content
FROM feed_records, json_tree(doc) AS node
GROUP BY _row_id
