-- Days without a silver row between each area's first and last day.
-- uses: silver_demand
SELECT b.area_code, CAST(g.d AS DATE) AS day
FROM (SELECT area_code, min(day) AS d0, max(day) AS d1 FROM silver_demand WHERE day IS NOT NULL GROUP BY area_code) b,
     generate_series(b.d0, b.d1, INTERVAL 1 DAY) g(d)
WHERE NOT EXISTS (SELECT 1 FROM silver_demand s WHERE s.area_code = b.area_code AND s.day = CAST(g.d AS DATE))
