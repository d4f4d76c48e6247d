-- uses: successful_entries
SELECT source, github_url, count(*) AS entries FROM successful_entries GROUP BY ALL
