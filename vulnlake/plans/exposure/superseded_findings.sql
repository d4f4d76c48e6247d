-- uses: all_findings, labelled_revisions
SELECT advisory_id, count(*) FILTER (is_latest AND withdrawn_at IS NULL) AS live,
       count(*) FILTER (is_latest AND withdrawn_at IS NOT NULL) AS withdrawn,
       count(*) FILTER (NOT is_latest) AS superseded
FROM all_findings JOIN labelled_revisions ON _row_id = internal_id
GROUP BY advisory_id
