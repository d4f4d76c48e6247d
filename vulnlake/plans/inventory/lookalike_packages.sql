-- uses: edges_with_packages
WITH packages AS (
    SELECT ecosystem, name, count(DISTINCT parent_id) AS users FROM edges_with_packages GROUP BY ALL
)
SELECT s.ecosystem, s.name AS suspect_name, p.name AS popular_name, s.users AS suspect_users, p.users AS popular_users
FROM packages s JOIN packages p ON s.ecosystem = p.ecosystem AND p.users >= 10 AND p.users >= 5 * s.users
WHERE abs(length(s.name) - length(p.name)) <= 1
  AND list_bool_or(list_transform(range(length(s.name) + 1), lambda i:
      left(s.name, i) = left(p.name, i)
      AND substr(s.name, i + 1 + (length(s.name) >= length(p.name))::INT)
        = substr(p.name, i + 1 + (length(p.name) >= length(s.name))::INT)))
