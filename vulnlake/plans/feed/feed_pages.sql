-- Each page with its records, which are null if the page is bad.
SELECT page_id, run_at,
       CASE WHEN http_status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
       END AS records
FROM advisory_pages
