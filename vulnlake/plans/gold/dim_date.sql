-- The date dimension: 1,500 days.
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date,
       year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, quarter(d)::INT AS quarter,
       dayname(d) AS day_name, monthname(d) AS month_name, (isodow(d) > 5)::INT AS is_weekend
FROM generate_series(DATE '2024-01-01', DATE '2028-02-08', INTERVAL 1 DAY) AS days (d)
