-- uses: successful_entries
SELECT manifest, ecosystem, count(*) AS entries FROM successful_entries GROUP BY ALL
