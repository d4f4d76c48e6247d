-- uses: labelled_revisions
SELECT _row_id, severity_label, severity_rank FROM labelled_revisions
