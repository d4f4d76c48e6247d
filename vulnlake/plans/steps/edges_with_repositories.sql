-- uses: hosted_identities
SELECT * EXCLUDE (id) FROM dependency_relations JOIN hosted_identities ON id = parent_id
