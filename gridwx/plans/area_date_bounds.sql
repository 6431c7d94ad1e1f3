-- First and last demand day per area.
-- uses: silver_demand
SELECT area_code, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count
FROM silver_demand GROUP BY area_code
