-- uses: weather_candidates
SELECT site_code, day, temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, extracted_at
FROM weather_candidates
QUALIFY row_number() OVER (PARTITION BY site_code, day ORDER BY extracted_at DESC, doc_id DESC, pos DESC) = 1
