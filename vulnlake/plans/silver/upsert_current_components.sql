-- uses: accepted_components
WITH sightings AS (
    SELECT *, 'stored' AS source FROM components
    UNION ALL
    SELECT * EXCLUDE (line_id, load_id), 'new' FROM accepted_components
)
SELECT * EXCLUDE (source), min(last_update) OVER same_id AS first_seen, count(*) OVER same_id AS sightings,
       CASE WHEN count(DISTINCT source) OVER same_id = 2 THEN 'both' ELSE source END AS origin
FROM sightings
WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update DESC, purl DESC, name DESC, ecosystem DESC,
                           github_url DESC NULLS LAST) = 1
