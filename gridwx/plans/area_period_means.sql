-- Mean demand and temperature per area over the whole table.
-- uses: fact
SELECT area_code, avg(demand_mwh) AS mean_demand_mwh, avg(temp_mean_c) AS mean_temp_c, count(*) AS days
FROM fact GROUP BY area_code
