-- Weather rolled up from sites to their area per day.
-- uses: area_weather
SELECT area_code, day, temp_mean_c, temp_max_c, temp_min_c, precipitation_mean_mm, site_count FROM area_weather
