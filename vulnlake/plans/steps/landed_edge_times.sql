-- uses: bronze_documents
SELECT line_id,
       CASE WHEN (doc ->> 'detected_at') LIKE '____-__-__T%'
            THEN date_trunc('millisecond', try_cast(doc ->> 'detected_at' AS TIMESTAMPTZ)) END AS detected_at
FROM bronze_lines l LEFT JOIN bronze_documents USING (line_id)
WHERE l.folder = 'dependency_relations' AND contains(l.file_name, '.jsonl')
