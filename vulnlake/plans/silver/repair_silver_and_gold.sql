-- uses: fact_vulnerability_scan, affected_packages, labelled_revisions
-- The fact of the repaired tables, less the fact of the given ones.
WITH edges AS (
    SELECT DISTINCT lower(parent_id) AS parent_id, child_id, version, depth, detected_at
    FROM dependency_relations
    WHERE regexp_full_match(parent_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
),
weaknesses AS (
    SELECT _parent_id AS _row_id, list_sort(list(cwe_id)) AS cwes FROM advisories_cwes GROUP BY ALL
),
entries AS (
    SELECT _parent_id AS _row_id,
           list_sort(list([package__ecosystem, package__name, first_patched_version, vulnerable_version_range]))
               AS packages
    FROM advisories_vulnerabilities
    GROUP BY ALL
),
revisions AS (
    SELECT * FROM labelled_revisions LEFT JOIN weaknesses USING (_row_id) LEFT JOIN entries USING (_row_id)
    QUALIFY _row_id = max(_row_id) OVER (PARTITION BY ghsa_id, cve_id, severity, summary, cvss__score, updated_at,
                                                      published_at, withdrawn_at, description, cwes, packages)
),
signed AS (
    SELECT *, -1 AS sign FROM fact_vulnerability_scan
    UNION ALL
    SELECT md5_number_upper(parent_id || child_id || internal_id)::DECIMAL(20, 0),
           strftime(detected_at, '%Y%m%d')::INT, parent_id,
           md5_number_upper(child_id || coalesce(version, ''))::DECIMAL(20, 0), ghsa_id, severity_label,
           cvss__score, 1, (first_patched_version IS NOT NULL)::INT, date_trunc('millisecond', detected_at), 1
    FROM edges JOIN affected_packages ON dependency_id = child_id JOIN revisions ON _row_id = internal_id
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS delta FROM signed GROUP BY ALL HAVING delta <> 0
