-- GWh per area, Monday week and technology.
-- uses: silver_generation
SELECT area_code, CAST(date_trunc('week', day) AS DATE) AS week, technology, sum(generation_mwh) / 1000.0 AS gwh
FROM silver_generation GROUP BY ALL
