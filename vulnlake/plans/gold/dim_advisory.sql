-- uses: labelled_revisions, weakness_lists
SELECT ghsa_id AS advisory_id, cve_id, severity_label, summary, cvss__score,
       coalesce(cwe_list, []) AS cwe_list, _row_id AS internal_id
FROM labelled_revisions LEFT JOIN weakness_lists w ON w.internal_id = _row_id
