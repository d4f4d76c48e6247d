-- uses: successful_entries
SELECT version, count(*) AS entries FROM successful_entries GROUP BY ALL
