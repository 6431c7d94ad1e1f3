SELECT site_code, day, temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, extracted_at, reading_id
FROM (
    SELECT DISTINCT site_code, TRY_CAST(obs_date AS DATE) AS day, temp_max_c, temp_min_c, temp_mean_c,
           precipitation_mm, extracted_at, reading_id
    FROM weather_readings
)
QUALIFY row_number() OVER (PARTITION BY site_code, day ORDER BY extracted_at DESC, reading_id DESC) = 1
