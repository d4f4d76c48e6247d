-- uses: version_aware_findings, open_matches, plain_versions, version_pins, range_comparisons
WITH pins AS (
    SELECT dependency_id, version, pin, count(DISTINCT repo_id) AS repositories,
           count(DISTINCT advisory_id) AS advisories
    FROM version_aware_findings JOIN version_pins USING (version)
    WHERE verdict = 'affected'
    GROUP BY ALL
),
entries AS (SELECT DISTINCT dependency_id, first_patched_version, vulnerable_version_range FROM open_matches),
patches AS (
    SELECT DISTINCT dependency_id, plain, numbers
    FROM entries JOIN plain_versions ON plain = replace(first_patched_version, ' ', '')
),
vulnerable AS (
    SELECT dependency_id, plain
    FROM patches JOIN entries USING (dependency_id) JOIN range_comparisons ON text = vulnerable_version_range
    GROUP BY dependency_id, plain, text
    HAVING bool_and(CASE WHEN numbers < bound THEN takes_lower WHEN numbers = bound THEN takes_equal
                         ELSE takes_higher END)
)
SELECT pins.dependency_id, version, repositories, advisories, plain AS target, numbers[1] <> pin[1] AS crosses_major
FROM pins
LEFT JOIN (SELECT * FROM patches ANTI JOIN vulnerable USING (dependency_id, plain)) safe
    ON safe.dependency_id = pins.dependency_id AND numbers > pin
QUALIFY row_number() OVER (PARTITION BY pins.dependency_id, version ORDER BY numbers, plain) = 1
