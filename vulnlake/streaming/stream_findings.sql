-- uses: fact_vulnerability_scan
SELECT * FROM fact_vulnerability_scan
