SELECT DISTINCT id, name, github_url FROM components WHERE github_url IS NOT NULL
