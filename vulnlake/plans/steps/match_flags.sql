-- uses: affected_packages
SELECT dependency_id, internal_id, first_patched_version, 1 AS is_vulnerable,
       (first_patched_version IS NOT NULL)::INT AS has_patch
FROM affected_packages JOIN advisories ON _row_id = internal_id
