-- uses: fetch_days
SELECT *, dayname(full_date) AS day_name, monthname(full_date) AS month_name FROM fetch_days
