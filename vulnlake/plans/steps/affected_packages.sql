-- uses: ecosystem_aliases
SELECT name, ecosystem, _parent_id AS internal_id, first_patched_version, vulnerable_version_range,
       id AS dependency_id
FROM advisories_vulnerabilities
LEFT JOIN ecosystem_aliases USING (package__ecosystem)
JOIN (SELECT DISTINCT id, name, ecosystem FROM components)
    ON name = package__name AND ecosystem IN (package__ecosystem, also_known_as)
