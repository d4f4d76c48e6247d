-- uses: repository_links, latest_snapshots
WITH RECURSIVE neighbours AS (
    SELECT src, dst FROM repository_links
    UNION SELECT dst, src FROM repository_links
    UNION SELECT repository, repository FROM latest_snapshots
),
labels (repository, label) AS (
    SELECT src, src FROM neighbours GROUP BY src HAVING src <= min(dst)
    UNION
    SELECT dst, label FROM labels JOIN neighbours ON src = repository WHERE label < dst
)
SELECT repository, min(label) AS island, count(*) OVER (PARTITION BY min(label)) AS island_size
FROM labels
GROUP BY repository
