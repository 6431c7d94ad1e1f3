-- Degree days per site and day, base 18.
-- uses: silver_weather
SELECT site_code, day, temp_mean_c,
       coalesce(greatest(18 - temp_mean_c, 0.0), 0.0) AS heating_degree_days,
       coalesce(greatest(temp_mean_c - 18, 0.0), 0.0) AS cooling_degree_days
FROM silver_weather
