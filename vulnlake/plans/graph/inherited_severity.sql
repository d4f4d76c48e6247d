-- uses: open_matches, warehouse_repository_links
WITH RECURSIVE reach (start, repo_id) AS (
    SELECT parent_id, parent_id FROM dependency_relations
    UNION
    SELECT start, dst_id FROM reach JOIN warehouse_repository_links ON src_id = repo_id
),
ranks AS (SELECT repo_id, max(severity_rank) AS worst FROM open_matches GROUP BY ALL)
SELECT start AS repo_id, coalesce(max(worst) FILTER (ranks.repo_id = start), 0) AS own_rank,
       coalesce(max(worst), 0) AS inherited_rank,
       first(ranks.repo_id ORDER BY worst DESC NULLS LAST, ranks.repo_id) AS origin_id
FROM reach LEFT JOIN ranks ON ranks.repo_id = reach.repo_id
GROUP BY start
