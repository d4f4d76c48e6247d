-- uses: fetch_days
SELECT *, (isodow(full_date) > 5)::INT AS is_weekend FROM fetch_days
