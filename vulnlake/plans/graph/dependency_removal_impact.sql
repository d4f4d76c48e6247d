-- uses: crawl_reach, transitive_exposure, repository_links, latest_snapshots, successful_entries, labelled_revisions, ecosystem_aliases, severity_words
-- Each request is crawled anew without each of its dependencies.
WITH RECURSIVE drops AS (
    SELECT request_id, src AS own, dst AS dependency, entries, coalesce(max_depth, 2) AS bound
    FROM crawl_requests JOIN repository_links ON src = owner || '/' || repo AND dst <> src
),
walk AS (
    SELECT request_id, dependency, own, bound, own AS repository, 1 AS depth FROM drops
    UNION
    SELECT request_id, dependency, own, bound, dst, depth + 1
    FROM walk JOIN repository_links ON src = repository
    WHERE depth < bound AND NOT (src = own AND dst = dependency)
),
reach AS (
    SELECT request_id, dependency, count(DISTINCT repository) AS reached,
           bool_or(repository = dependency) AS still_reached
    FROM walk
    GROUP BY ALL
),
exposed AS (
    SELECT DISTINCT request_id, dependency, ghsa_id AS advisory_id
    FROM walk w
    JOIN latest_snapshots USING (repository)
    JOIN successful_entries USING (snapshot_id)
    JOIN (advisories_vulnerabilities LEFT JOIN ecosystem_aliases USING (package__ecosystem))
        ON name = package__name AND ecosystem IN (package__ecosystem, also_known_as)
    JOIN labelled_revisions ON _row_id = _parent_id AND is_latest AND withdrawn_at IS NULL
    WHERE w.repository <> own OR source IS DISTINCT FROM dependency
),
gone AS (
    SELECT request_id, dependency, list(advisory_id ORDER BY advisory_id) AS cleared,
           arg_max(severity_label, label_rank) AS worst_cleared
    FROM drops JOIN transitive_exposure USING (request_id) JOIN severity_words ON word = severity_label
    ANTI JOIN exposed USING (request_id, dependency, advisory_id)
    GROUP BY ALL
)
SELECT request_id, dependency, entries, reached_before - reached AS repositories_dropped, still_reached,
       coalesce(cleared, []) AS cleared, worst_cleared, coalesce(remaining, 0) AS remaining
FROM drops
JOIN reach USING (request_id, dependency)
JOIN (SELECT request_id, count(*) AS reached_before FROM crawl_reach GROUP BY ALL) USING (request_id)
LEFT JOIN gone USING (request_id, dependency)
LEFT JOIN (SELECT request_id, dependency, count(*) AS remaining FROM exposed GROUP BY ALL)
    USING (request_id, dependency)
