-- Trailing seven-row mean of demand per area.
-- uses: silver_demand
SELECT area_code, day, demand_mwh,
       avg(demand_mwh) OVER (PARTITION BY area_code ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7d
FROM silver_demand
