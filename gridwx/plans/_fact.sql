-- uses: silver_demand, area_weather, area_generation_exact
SELECT d.area_code, d.day, d.demand_mwh, w.temp_mean_c, w.temp_max_c, w.temp_min_c, w.precipitation_mean_mm,
       CASE WHEN w.temp_mean_c IS NULL THEN 0.0 ELSE greatest(18 - w.temp_mean_c, 0.0) END AS heating_degree_days,
       CASE WHEN w.temp_mean_c IS NULL THEN 0.0 ELSE greatest(w.temp_mean_c - 18, 0.0) END AS cooling_degree_days,
       CAST(g.renewable_mwh AS DOUBLE) AS renewable_mwh, CAST(g.total_mwh AS DOUBLE) AS total_mwh,
       CASE WHEN g.total_mwh <> 0 THEN sign(g.renewable_mwh) * sign(g.total_mwh) * ((CAST(abs(g.renewable_mwh) * 1000000000 AS HUGEINT) * 20000 + CAST(abs(g.total_mwh) * 1000000000 AS HUGEINT)) // (2 * CAST(abs(g.total_mwh) * 1000000000 AS HUGEINT))) / 100.0 END AS pct_renewable
FROM silver_demand d
LEFT JOIN area_weather w ON w.area_code = d.area_code AND w.day = d.day
LEFT JOIN area_generation_exact g ON g.area_code = d.area_code AND g.day = d.day
