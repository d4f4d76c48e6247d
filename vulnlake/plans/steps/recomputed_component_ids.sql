-- uses: purl_ids
SELECT DISTINCT c.id, purl, p.id AS id_from_purl FROM components c JOIN purl_ids p USING (purl)
