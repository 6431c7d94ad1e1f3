-- Day of highest demand per area, earliest on ties.
-- uses: silver_demand
SELECT area_code, day AS peak_day, demand_mwh AS peak_demand_mwh
FROM silver_demand WHERE demand_mwh IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY demand_mwh DESC, day ASC) = 1
