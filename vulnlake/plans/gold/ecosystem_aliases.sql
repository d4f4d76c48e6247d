-- Ecosystem names of the feed, and the name that components use for the same one.
SELECT *
FROM (VALUES ('pip', 'pypi'), ('composer', 'packagist'), ('actions', 'githubactions'))
    AS aliases (package__ecosystem, also_known_as)
