SELECT id, purl, name, ecosystem, github_url, last_update FROM components
