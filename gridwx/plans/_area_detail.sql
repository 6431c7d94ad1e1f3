-- uses: fact, calendar
SELECT f.area_code, f.day, f.demand_mwh / 1000.0 AS demand_gwh, f.temp_mean_c, f.renewable_mwh, f.total_mwh,
       c.day_name, c.season, CASE WHEN c.is_weekend THEN 'Fin de semana' ELSE 'Laborable' END AS day_type,
       avg(f.demand_mwh / 1000.0) OVER (PARTITION BY f.area_code ORDER BY f.day
                                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7d
FROM fact f
JOIN calendar c ON c.day = f.day
