-- uses: labelled_revisions
SELECT _row_id, severity, severity_label FROM labelled_revisions
