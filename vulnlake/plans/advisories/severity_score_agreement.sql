-- uses: labelled_revisions
SELECT severity_label, is_fallback,
       CASE WHEN cvss__score > 0 AND cvss__score < 4 THEN 'low'
            WHEN cvss__score >= 4 AND cvss__score < 7 THEN 'moderate'
            WHEN cvss__score >= 7 AND cvss__score < 9 THEN 'high'
            WHEN cvss__score BETWEEN 9 AND 10 THEN 'critical'
            ELSE 'unrated' END AS score_band,
       count(*) AS revisions, count(DISTINCT ghsa_id) AS advisories
FROM labelled_revisions
GROUP BY ALL
