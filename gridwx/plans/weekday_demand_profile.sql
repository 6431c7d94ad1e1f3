-- Mean demand per area and ISO weekday.
-- uses: fact, calendar
SELECT f.area_code, c.iso_weekday, c.day_name, avg(f.demand_mwh) AS mean_demand_mwh, count(f.demand_mwh) AS days
FROM fact f JOIN calendar c ON c.day = f.day
GROUP BY ALL
