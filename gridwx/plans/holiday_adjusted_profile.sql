-- Mean demand by kind of day; an area keeps the holidays listed under its own code.
-- uses: silver_demand
SELECT area_code, day_type, count(*) AS days, avg(demand_mwh) AS mean_demand_mwh
FROM (
    SELECT area_code, demand_mwh,
           CASE WHEN isodow(day) > 5 THEN 'Fin de semana'
                WHEN EXISTS (SELECT 1 FROM holidays h WHERE h.area_code = s.area_code AND h.holiday_date = s.day) THEN 'Festivo'
                ELSE 'Laborable' END AS day_type
    FROM silver_demand s
    WHERE demand_mwh IS NOT NULL AND day IS NOT NULL
)
GROUP BY area_code, day_type
