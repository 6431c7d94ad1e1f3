-- Demand not above zero; mean temperature outside [-20, 50].
-- uses: silver_demand, silver_weather
SELECT 'demand_positive' AS check_name, area_code AS series_code, day, demand_mwh AS value
FROM silver_demand WHERE demand_mwh <= 0
UNION ALL
SELECT 'temp_mean_range', site_code, day, temp_mean_c
FROM silver_weather WHERE temp_mean_c < -20 OR temp_mean_c > 50
