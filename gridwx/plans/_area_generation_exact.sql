-- uses: silver_generation
SELECT area_code, day,
       sum(CASE WHEN renewable_type = 'Renovable' THEN CAST(generation_mwh AS DECIMAL(38,9)) END) AS renewable_mwh,
       sum(CAST(generation_mwh AS DECIMAL(38,9))) AS total_mwh
FROM silver_generation
GROUP BY area_code, day
