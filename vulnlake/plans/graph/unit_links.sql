-- uses: snapshot_units, repository_links
-- Each link between two repositories, by the units of its ends.
SELECT a.unit AS src_unit, b.unit AS dst_unit
FROM repository_links JOIN snapshot_units a ON a.repository = src JOIN snapshot_units b ON b.repository = dst
WHERE src <> dst
