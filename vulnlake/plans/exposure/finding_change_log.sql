-- uses: affected_packages
-- Works out each finding's state afresh on every day on which its repository or its advisory has a row.
WITH declared AS (
    SELECT DISTINCT parent_id AS repo_id, child_id AS dependency_id, detected_at::DATE AS day
    FROM dependency_relations
),
scans AS (SELECT DISTINCT repo_id, day FROM declared),
revisions AS (
    SELECT ghsa_id AS advisory_id, updated_at::DATE AS day, _row_id, withdrawn_at
    FROM advisories
    QUALIFY row_number() OVER (PARTITION BY ghsa_id, day ORDER BY updated_at DESC, _row_id DESC) = 1
),
named AS (
    SELECT DISTINCT advisory_id, dependency_id, day
    FROM revisions JOIN affected_packages ON internal_id = _row_id
    WHERE withdrawn_at IS NULL
),
triples AS (SELECT DISTINCT repo_id, dependency_id, advisory_id FROM declared JOIN named USING (dependency_id)),
days AS (
    SELECT triples.*, day FROM triples JOIN scans USING (repo_id)
    UNION SELECT triples.*, day FROM triples JOIN revisions USING (advisory_id)
),
states AS (
    SELECT t.*, d.day IS NOT NULL AS is_declared, n.day IS NOT NULL AS is_named
    FROM days t
    ASOF LEFT JOIN scans s ON s.repo_id = t.repo_id AND s.day <= t.day
    ASOF LEFT JOIN revisions r ON r.advisory_id = t.advisory_id AND r.day <= t.day
    LEFT JOIN declared d ON d.repo_id = t.repo_id AND d.dependency_id = t.dependency_id AND d.day = s.day
    LEFT JOIN named n ON n.advisory_id = t.advisory_id AND n.dependency_id = t.dependency_id AND n.day = r.day
),
steps AS (
    SELECT *, lag(is_declared, 1, false) OVER own AS was_declared, lag(is_named, 1, false) OVER own AS was_named
    FROM states
    WINDOW own AS (PARTITION BY repo_id, dependency_id, advisory_id ORDER BY day)
)
SELECT repo_id, dependency_id, advisory_id, day AS changed_on,
       CASE WHEN is_declared AND is_named THEN 'opened' ELSE 'closed' END AS change,
       CASE WHEN is_named = was_named THEN 'repository' WHEN is_declared = was_declared THEN 'advisory'
            ELSE 'both' END AS cause
FROM steps
WHERE (is_declared AND is_named) <> (was_declared AND was_named)
