SELECT area_code, day, technology, renewable_type, generation_mwh, mix_share, extracted_at, reading_id
FROM (
    SELECT DISTINCT area_code, TRY_CAST(substr(reading_time, 1, 10) AS DATE) AS day, technology,
           renewable_type, generation_mwh, mix_share, extracted_at, reading_id
    FROM generation_readings
    WHERE area_code IS NOT NULL AND technology IS NOT NULL AND lower(technology) NOT LIKE '%total%'
)
QUALIFY row_number() OVER (PARTITION BY area_code, day, technology ORDER BY extracted_at DESC, reading_id DESC) = 1
