-- uses: open_matches, plain_versions, range_comparisons
-- Both sides are tried on 0, on every bound that either names, and on a version just above each.
WITH pairs AS (SELECT DISTINCT version, vulnerable_version_range AS named FROM open_matches),
series AS (
    SELECT version, numbers, written,
           CASE WHEN squeezed = '^' || plain
                    THEN coalesce(list_position(list_transform(written, lambda n: n > 0), true), len(written))
                WHEN squeezed = '~>' || plain THEN greatest(len(written) - 1, 1)
                WHEN squeezed = '=' || plain || '.*.*' AND len(written) = 1 THEN 1 END AS kept
    FROM (SELECT DISTINCT version, replace(version, ' ', '') AS squeezed FROM pairs)
    JOIN plain_versions ON plain = regexp_extract(squeezed, '[0-9]+(\.[0-9]+)*')
    WHERE kept IS NOT NULL
),
requirements (text, bound, takes_lower, takes_equal, takes_higher) AS (
    SELECT * EXCLUDE (sign) FROM range_comparisons
    UNION SELECT version, numbers, false, true, true FROM series
    UNION SELECT version, list_resize(written[:kept - 1] || [written[kept] + 1], 4, 0), true, false, false FROM series
    UNION SELECT version, [0, 0, 0, 0], false, true, true FROM pairs WHERE coalesce(trim(version, ' '), '') = ''
),
tests AS (
    SELECT pairs.*, true AS is_requirement, r.* EXCLUDE (text)
    FROM pairs JOIN requirements r ON text IS NOT DISTINCT FROM version
    UNION ALL
    SELECT pairs.*, false, r.* EXCLUDE (text, sign) FROM pairs JOIN range_comparisons r ON text = named
),
probes AS (SELECT DISTINCT version, named, unnest([[0, 0, 0, 0], bound, bound || [1]]) AS probe FROM tests),
outcomes AS (
    SELECT t.version, t.named, probe, is_requirement,
           CASE WHEN probe < bound THEN takes_lower WHEN probe = bound THEN takes_equal ELSE takes_higher END AS met
    FROM tests t JOIN probes p ON p.version IS NOT DISTINCT FROM t.version AND p.named = t.named
),
verdicts AS (
    SELECT version, named, probe,
           bool_and(met) FILTER (is_requirement) AS allowed, bool_and(met) FILTER (NOT is_requirement) AS held
    FROM outcomes
    GROUP BY ALL
)
SELECT pairs.version, pairs.named AS vulnerable_version_range,
       CASE WHEN count(allowed) = 0 OR count(held) = 0 THEN 'unreadable'
            WHEN NOT bool_or(allowed AND held) THEN 'never'
            WHEN bool_and(held OR NOT allowed) THEN 'always'
            ELSE 'possible' END AS overlap
FROM pairs LEFT JOIN verdicts v ON v.version IS NOT DISTINCT FROM pairs.version AND v.named = pairs.named
GROUP BY ALL
