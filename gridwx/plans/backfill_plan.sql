-- Days without a value per source, between an area's first and last demand day.
-- uses: silver_demand, silver_generation, silver_weather
WITH spine AS (
    SELECT b.area_code, CAST(g.d AS DATE) AS day
    FROM (SELECT area_code, min(day) AS d0, max(day) AS d1 FROM silver_demand WHERE day IS NOT NULL GROUP BY area_code) b,
         generate_series(b.d0, b.d1, INTERVAL 1 DAY) g(d)
),
located AS (SELECT DISTINCT s.site_code, a.area_code FROM weather_sites s JOIN grid_areas a ON a.area_id = s.area_id),
present AS (
    SELECT 'grid_demand' AS source, area_code, day FROM silver_demand WHERE demand_mwh IS NOT NULL
    UNION SELECT 'grid_generation', area_code, day FROM silver_generation WHERE generation_mwh IS NOT NULL
    UNION SELECT 'weather_daily', l.area_code, w.day FROM silver_weather w JOIN located l ON l.site_code = w.site_code WHERE w.temp_mean_c IS NOT NULL
),
needed AS (
    SELECT source, area_code, day FROM spine, (VALUES ('grid_demand'), ('grid_generation')) v(source)
    UNION ALL SELECT 'weather_daily', area_code, day FROM spine WHERE area_code IN (SELECT area_code FROM located)
)
SELECT source, area_code, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS missing_days
FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.source = n.source AND p.area_code = n.area_code AND p.day = n.day)
GROUP BY ALL
