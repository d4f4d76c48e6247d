WITH edges AS (
    SELECT parent_id, coalesce(replace(version, ' ', ''), '') AS v, coalesce(ecosystem, 'missing') AS ecosystem
    FROM dependency_relations
    LEFT JOIN (SELECT id, min(ecosystem) AS ecosystem FROM components GROUP BY id) ON id = child_id
)
SELECT ecosystem,
       CASE WHEN v = '' THEN 'open'
            WHEN regexp_full_match(v, '=[0-9a-fA-F]{40}') THEN 'commit'
            WHEN regexp_full_match(v, '=[0-9]{1,9}(\.[0-9]{1,9}){0,3}') THEN 'pin'
            WHEN contains(v, '||') THEN 'alternatives'
            WHEN contains(v, '*') THEN 'wildcard'
            WHEN v[1] IN ('^', '~') THEN 'compatible'
            WHEN v[1] IN ('<', '>') THEN 'range'
            ELSE 'other' END AS style,
       count(*) AS edges, count(DISTINCT parent_id) AS repositories,
       count(*) / sum(count(*)) OVER (PARTITION BY ecosystem) AS share
FROM edges
GROUP BY ecosystem, style
