-- The daily fact built from raw documents (from an empty state).
-- uses: doc_demand, doc_weather, doc_generation
WITH w AS (
    SELECT a.area_code, x.day, CASE WHEN count(x.temp_mean_c) > 0 THEN sign(sum(CAST(x.temp_mean_c AS DECIMAL(38,9)))) * ((CAST(abs(sum(CAST(x.temp_mean_c AS DECIMAL(38,9)))) * 1000000000 AS HUGEINT) * 200 + count(x.temp_mean_c) * 1000000000) // (2 * count(x.temp_mean_c) * 1000000000)) / 100.0 END AS temp_mean_c,
           max(x.temp_max_c) AS temp_max_c, min(x.temp_min_c) AS temp_min_c,
           CASE WHEN count(x.precipitation_mm) > 0 THEN sign(sum(CAST(x.precipitation_mm AS DECIMAL(38,9)))) * ((CAST(abs(sum(CAST(x.precipitation_mm AS DECIMAL(38,9)))) * 1000000000 AS HUGEINT) * 200 + count(x.precipitation_mm) * 1000000000) // (2 * count(x.precipitation_mm) * 1000000000)) / 100.0 END AS precipitation_mean_mm
    FROM doc_weather x JOIN weather_sites s ON s.site_code = x.site_code JOIN grid_areas a ON a.area_id = s.area_id
    GROUP BY a.area_code, x.day
),
g AS (
    SELECT area_code, day,
           sum(CASE WHEN renewable_type = 'Renovable' THEN CAST(generation_mwh AS DECIMAL(38,9)) END) AS renewable_mwh,
           sum(CAST(generation_mwh AS DECIMAL(38,9))) AS total_mwh
    FROM doc_generation GROUP BY area_code, day
)
SELECT d.area_code, d.day, d.demand_mwh, w.temp_mean_c, w.temp_max_c, w.temp_min_c, w.precipitation_mean_mm,
       CASE WHEN w.temp_mean_c IS NULL THEN 0.0 ELSE greatest(18 - w.temp_mean_c, 0.0) END AS heating_degree_days,
       CASE WHEN w.temp_mean_c IS NULL THEN 0.0 ELSE greatest(w.temp_mean_c - 18, 0.0) END AS cooling_degree_days,
       CAST(g.renewable_mwh AS DOUBLE) AS renewable_mwh, CAST(g.total_mwh AS DOUBLE) AS total_mwh,
       CASE WHEN g.total_mwh <> 0 THEN sign(g.renewable_mwh) * sign(g.total_mwh) * ((CAST(abs(g.renewable_mwh) * 1000000000 AS HUGEINT) * 20000 + CAST(abs(g.total_mwh) * 1000000000 AS HUGEINT)) // (2 * CAST(abs(g.total_mwh) * 1000000000 AS HUGEINT))) / 100.0 END AS pct_renewable
FROM doc_demand d
LEFT JOIN w ON w.area_code = d.area_code AND w.day = d.day
LEFT JOIN g ON g.area_code = d.area_code AND g.day = d.day
