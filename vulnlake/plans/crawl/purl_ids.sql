-- uses: successful_entries
-- The version 5 UUID of every package URL that occurs.
WITH purls AS (
    SELECT purl FROM successful_entries
    UNION SELECT 'pkg:github/' || owner || '/' || repo FROM dependency_snapshots
    UNION SELECT purl FROM components
),
digests AS (
    -- The hex constant is the URL namespace of RFC 4122.
    SELECT purl, sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(purl)) AS h FROM purls
)
SELECT purl,
       printf('%s-%s-5%s-%x%s-%s', h[1:8], h[9:12], h[14:16], ('0x' || h[17])::INT % 4 + 8, h[18:20], h[21:32]) AS id
FROM digests
