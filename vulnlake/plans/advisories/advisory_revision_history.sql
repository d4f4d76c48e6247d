-- uses: labelled_revisions
WITH standing AS (
    SELECT * FROM labelled_revisions QUALIFY _row_id = max(_row_id) OVER (PARTITION BY ghsa_id, updated_at)
)
SELECT ghsa_id AS advisory_id, updated_at AS valid_from, lead(updated_at) OVER history AS valid_to,
       (row_number() OVER history)::INT AS revision_no, _row_id AS internal_id, severity_label, cvss__score,
       withdrawn_at IS NOT NULL AS is_withdrawn,
       CASE sign(severity_rank - lag(severity_rank) OVER history)
            WHEN 1 THEN 'raised' WHEN -1 THEN 'lowered' WHEN 0 THEN 'same' ELSE 'first' END AS severity_change
FROM standing
WINDOW history AS (PARTITION BY ghsa_id ORDER BY updated_at)
