-- uses: plain_versions
-- The requirement texts that pin a plain version.
SELECT version, numbers AS pin
FROM (SELECT DISTINCT version FROM dependency_relations)
JOIN plain_versions ON replace(version, ' ', '') = '=' || plain
