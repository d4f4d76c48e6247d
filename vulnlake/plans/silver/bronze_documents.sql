-- The lines of data files that are JSON objects.
SELECT *
FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM bronze_lines)
WHERE contains(file_name, '.jsonl') AND json_type(doc) = 'OBJECT'
