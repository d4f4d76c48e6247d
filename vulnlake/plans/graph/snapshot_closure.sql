-- uses: repository_links, latest_snapshots
-- Each repository with all that it can reach, itself included.
WITH RECURSIVE reach (start, reached) AS (
    SELECT repository, repository
    FROM (SELECT repository FROM latest_snapshots UNION SELECT dst FROM repository_links)
    UNION
    SELECT start, dst FROM reach JOIN repository_links ON src = reached
)
SELECT * FROM reach
