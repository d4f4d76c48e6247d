-- uses: fetch_days
WITH days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date FROM fetch_days
)
SELECT full_date, coalesce(edges, 0) AS edges FROM days LEFT JOIN fetch_days USING (full_date)
