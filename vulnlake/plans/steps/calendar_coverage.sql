-- uses: dim_date, fetch_days
SELECT dim_date.*, coalesce(edges, 0) AS edges FROM dim_date LEFT JOIN fetch_days USING (full_date)
