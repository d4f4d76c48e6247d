-- uses: severity_words
-- Each revision with its label, and whether it is its advisory's latest.
SELECT advisories.*, coalesce(label, 'low') AS severity_label, coalesce(label_rank, 1) AS severity_rank,
       label IS NULL AS is_fallback,
       row_number() OVER (PARTITION BY ghsa_id ORDER BY updated_at DESC, _row_id DESC) = 1 AS is_latest
FROM advisories LEFT JOIN severity_words ON word = lower(severity)
