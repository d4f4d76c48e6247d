-- uses: fetch_days
SELECT *, year(full_date)::INT AS year, month(full_date)::INT AS month, day(full_date)::INT AS day,
       quarter(full_date)::INT AS quarter
FROM fetch_days
