-- Headline figures of every area.
-- uses: area_detail
SELECT area_code, avg(demand_gwh) AS mean_demand_gwh,
       CASE WHEN sum(total_mwh) <> 0 THEN 100.0 * sum(coalesce(renewable_mwh, 0.0)) / sum(total_mwh) END
           AS renewable_share_pct,
       arg_max(demand_gwh, [demand_gwh, -epoch(day)]) FILTER (WHERE demand_gwh IS NOT NULL) AS peak_demand_gwh,
       arg_max(day, [demand_gwh, -epoch(day)]) FILTER (WHERE demand_gwh IS NOT NULL) AS peak_day,
       arg_max(day_name, [demand_gwh, -epoch(day)]) FILTER (WHERE demand_gwh IS NOT NULL) AS peak_day_name,
       avg(temp_mean_c) AS mean_temp_c
FROM area_detail GROUP BY area_code
