-- uses: dim_advisory
SELECT internal_id, advisory_id, cwe_list FROM dim_advisory
