SELECT * FROM components WHERE github_url IS NOT NULL
