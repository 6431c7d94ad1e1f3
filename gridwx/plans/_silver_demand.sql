SELECT area_code, day, demand_mwh, extracted_at, reading_id
FROM (
    SELECT DISTINCT area_code, TRY_CAST(substr(reading_time, 1, 10) AS DATE) AS day,
           demand_mwh, extracted_at, reading_id
    FROM demand_readings
    WHERE area_code IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY area_code, day ORDER BY extracted_at DESC, reading_id DESC) = 1
