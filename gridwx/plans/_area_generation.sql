-- uses: silver_generation
SELECT area_code, day,
       sum(CASE WHEN renewable_type = 'Renovable' THEN generation_mwh END) AS renewable_mwh,
       sum(generation_mwh) AS total_mwh
FROM silver_generation
GROUP BY area_code, day
