-- uses: all_findings
SELECT * EXCLUDE (scanned_on, name, ecosystem, internal_id, severity_rank, updated_at),
       CASE WHEN greatest(detected_at, updated_at) < TIMESTAMPTZ '2026-05-01' THEN 1
            WHEN greatest(detected_at, updated_at) < TIMESTAMPTZ '2026-06-01' THEN 2
            ELSE 3 END AS refresh_no
FROM all_findings
