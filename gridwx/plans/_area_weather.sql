-- Site means rounded half away from zero from their exact decimal value.
-- uses: silver_weather
SELECT a.area_code, w.day,
       CASE WHEN count(w.temp_mean_c) > 0 THEN sign(sum(CAST(w.temp_mean_c AS DECIMAL(38,9)))) * ((CAST(abs(sum(CAST(w.temp_mean_c AS DECIMAL(38,9)))) * 1000000000 AS HUGEINT) * 200 + count(w.temp_mean_c) * 1000000000) // (2 * count(w.temp_mean_c) * 1000000000)) / 100.0 END AS temp_mean_c,
       max(w.temp_max_c) AS temp_max_c,
       min(w.temp_min_c) AS temp_min_c,
       CASE WHEN count(w.precipitation_mm) > 0 THEN sign(sum(CAST(w.precipitation_mm AS DECIMAL(38,9)))) * ((CAST(abs(sum(CAST(w.precipitation_mm AS DECIMAL(38,9)))) * 1000000000 AS HUGEINT) * 200 + count(w.precipitation_mm) * 1000000000) // (2 * count(w.precipitation_mm) * 1000000000)) / 100.0 END AS precipitation_mean_mm,
       count(*) AS site_count
FROM silver_weather w
JOIN weather_sites s ON s.site_code = w.site_code
JOIN grid_areas a ON a.area_id = s.area_id
GROUP BY a.area_code, w.day
