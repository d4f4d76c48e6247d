-- uses: feed_outcomes
WITH revisions AS (
    SELECT ghsa_id, cve_id, severity, summary, cvss__score, updated_at,
           withdrawn_at IS NOT NULL AS is_withdrawn, false AS is_incoming, _row_id
    FROM advisories
    UNION ALL BY NAME
    SELECT ghsa_id, cve_id, severity, summary, cvss__score, updated_at,
           is_withdrawn, true AS is_incoming, run_at, page_id, position
    FROM feed_outcomes
    WHERE outcome = 'loaded' AND ghsa_id IS NOT NULL
)
SELECT ghsa_id, cve_id, severity, summary, cvss__score, updated_at, is_withdrawn,
       CASE WHEN ghsa_id NOT IN (SELECT ghsa_id FROM advisories) THEN 'inserted'
            WHEN is_incoming THEN 'updated' ELSE 'kept' END AS action
FROM revisions
QUALIFY row_number() OVER (PARTITION BY ghsa_id ORDER BY updated_at DESC, is_incoming DESC, _row_id DESC,
                           run_at DESC, page_id DESC, position DESC) = 1
