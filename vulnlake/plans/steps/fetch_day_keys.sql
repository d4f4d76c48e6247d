-- uses: fetch_days
SELECT *, strftime(full_date, '%Y%m%d')::INT AS date_id FROM fetch_days
