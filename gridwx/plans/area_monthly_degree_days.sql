-- Degree-day totals per area and month.
-- uses: fact
SELECT area_code, CAST(date_trunc('month', day) AS DATE) AS month,
       sum(heating_degree_days) AS heating_degree_days, sum(cooling_degree_days) AS cooling_degree_days,
       avg(temp_mean_c) AS mean_temp_c, count(*) AS days
FROM fact GROUP BY ALL
