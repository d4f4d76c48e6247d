-- uses: plain_versions
-- The comparisons of every text that is a readable range.
WITH parts AS (
    SELECT text, unnest(string_split(replace(text, ' ', ''), ',')) AS part
    FROM (SELECT version AS text FROM dependency_relations
          UNION SELECT vulnerable_version_range FROM advisories_vulnerabilities)
)
SELECT text, regexp_extract(part, '^(<=|>=|<|>|=)') AS sign, numbers AS bound,
       contains(sign, '<') AS takes_lower, contains(sign, '=') AS takes_equal, contains(sign, '>') AS takes_higher
FROM parts LEFT JOIN plain_versions ON plain = regexp_extract(part, '(?s)^(<=|>=|<|>|=)(.*)', 2)
QUALIFY bool_and(numbers IS NOT NULL) OVER (PARTITION BY text)
