-- uses: snapshot_units, unit_links
SELECT repository, unit AS cycle_id, unit_size AS cycle_size,
       (SELECT count(*) FROM unit_links WHERE src_unit = unit AND dst_unit = unit) AS inner_links
FROM snapshot_units
WHERE unit_size > 1
