WITH cases AS (
    SELECT package__ecosystem AS ecosystem,
           (epoch_us(min(updated_at) FILTER (first_patched_version IS NOT NULL)) - epoch_us(min(updated_at)))
               / 86400e6 AS wait
    FROM advisories_vulnerabilities JOIN advisories ON _row_id = _parent_id
    WHERE package__ecosystem IS NOT NULL AND package__name IS NOT NULL
    GROUP BY ghsa_id, package__ecosystem, package__name
)
SELECT ecosystem, count(*) FILTER (wait = 0) AS patched_at_once, count(*) FILTER (wait > 0) AS patched_later,
       count(*) FILTER (wait IS NULL) AS unpatched,
       quantile_cont(wait, 0.5) FILTER (wait > 0) AS median_days,
       quantile_cont(wait, 0.9) FILTER (wait > 0) AS p90_days
FROM cases
GROUP BY ecosystem
