-- uses: edges_with_packages, ecosystem_aliases
WITH packages AS (
    SELECT ecosystem, name, count(DISTINCT parent_id) AS repositories FROM edges_with_packages GROUP BY ALL
),
entries AS (
    SELECT ghsa_id, package__name, v.package__ecosystem, exact.also_known_as,
           CASE lower(v.package__ecosystem) WHEN 'go' THEN 'golang' ELSE folded.also_known_as END AS loose_alias
    FROM advisories_vulnerabilities v
    JOIN advisories ON _row_id = _parent_id
    LEFT JOIN ecosystem_aliases exact ON exact.package__ecosystem = v.package__ecosystem
    LEFT JOIN ecosystem_aliases folded ON folded.package__ecosystem = lower(v.package__ecosystem)
    WHERE v.package__ecosystem IS NOT NULL
),
spellings AS (
    SELECT name AS spelling,
           regexp_replace(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[-_.]+', '-', 'g') AS loose
    FROM (SELECT name FROM packages UNION SELECT package__name FROM entries)
)
SELECT ecosystem, name, e.ghsa_id AS advisory_id, bool_or(name = e.package__name) AS same_name, repositories
FROM packages
JOIN spellings ours ON ours.spelling = name
JOIN spellings theirs USING (loose)
JOIN entries e ON e.package__name = theirs.spelling
WHERE ecosystem IN ('unknown', lower(e.package__ecosystem), loose_alias)
  AND NOT EXISTS (SELECT 1 FROM entries s
                  WHERE s.ghsa_id = e.ghsa_id AND s.package__name = name
                    AND ecosystem IN (s.package__ecosystem, s.also_known_as))
GROUP BY ALL
