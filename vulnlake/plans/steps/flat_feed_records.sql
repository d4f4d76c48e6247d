-- uses: feed_records
SELECT run_at, page_id, position, ghsa_id, cve_id, severity, summary, doc ->> 'description' AS description,
       doc ->> 'published_at' AS published_at, doc ->> 'updated_at' AS updated_at,
       doc ->> 'withdrawn_at' AS withdrawn_at, cvss__score
FROM feed_records
