-- uses: snapshot_units, unit_links
WITH RECURSIVE chains (unit, length) AS (
    SELECT unit, 0 FROM snapshot_units
    UNION
    SELECT src_unit, length + 1 FROM chains JOIN unit_links ON dst_unit = unit AND src_unit <> dst_unit
)
SELECT repository, unit, max(length) AS wave FROM snapshot_units JOIN chains USING (unit) GROUP BY ALL
