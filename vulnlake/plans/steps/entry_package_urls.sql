-- uses: successful_entries
SELECT ecosystem, name, purl, count(*) AS entries FROM successful_entries GROUP BY ALL
