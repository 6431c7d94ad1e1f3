-- Reported totals beside the sum of the technologies.
-- uses: silver_generation
SELECT t.area_code, t.day, t.technology, t.generation_mwh AS reported_mwh, p.mwh AS technologies_mwh,
       CASE WHEN t.generation_mwh <> 0 THEN 100 * p.mwh / t.generation_mwh END AS covered_pct
FROM (
    SELECT DISTINCT area_code, TRY_CAST(substr(reading_time, 1, 10) AS DATE) AS day, technology, generation_mwh, extracted_at, reading_id
    FROM generation_readings
    WHERE area_code IS NOT NULL AND technology ILIKE '%total%' AND technology NOT ILIKE '%subtotal%'
    QUALIFY row_number() OVER (PARTITION BY area_code, day, technology ORDER BY extracted_at DESC, reading_id DESC) = 1
) t
LEFT JOIN (SELECT area_code, day, sum(generation_mwh) AS mwh FROM silver_generation GROUP BY area_code, day) p
    ON p.area_code = t.area_code AND p.day = t.day
