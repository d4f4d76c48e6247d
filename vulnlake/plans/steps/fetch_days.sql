-- The days that have edges.
SELECT detected_at::DATE AS full_date, count(*) AS edges FROM dependency_relations GROUP BY ALL
