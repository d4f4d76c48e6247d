-- uses: repository_vertices, package_vertices
SELECT * FROM repository_vertices UNION ALL SELECT * FROM package_vertices
