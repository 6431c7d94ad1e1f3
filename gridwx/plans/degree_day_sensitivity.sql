-- Least-squares response of demand to heating and cooling degree days per area.
-- uses: fact
SELECT area_code,
       regr_slope(CASE WHEN heating_degree_days > 0 THEN demand_mwh END,
                  CASE WHEN heating_degree_days > 0 THEN heating_degree_days END) AS heating_slope,
       regr_intercept(CASE WHEN heating_degree_days > 0 THEN demand_mwh END,
                      CASE WHEN heating_degree_days > 0 THEN heating_degree_days END) AS heating_intercept,
       regr_r2(CASE WHEN heating_degree_days > 0 THEN demand_mwh END,
               CASE WHEN heating_degree_days > 0 THEN heating_degree_days END) AS heating_r2,
       regr_count(CASE WHEN heating_degree_days > 0 THEN demand_mwh END,
                  CASE WHEN heating_degree_days > 0 THEN heating_degree_days END) AS heating_days,
       regr_slope(CASE WHEN cooling_degree_days > 0 THEN demand_mwh END,
                  CASE WHEN cooling_degree_days > 0 THEN cooling_degree_days END) AS cooling_slope,
       regr_intercept(CASE WHEN cooling_degree_days > 0 THEN demand_mwh END,
                      CASE WHEN cooling_degree_days > 0 THEN cooling_degree_days END) AS cooling_intercept,
       regr_r2(CASE WHEN cooling_degree_days > 0 THEN demand_mwh END,
               CASE WHEN cooling_degree_days > 0 THEN cooling_degree_days END) AS cooling_r2,
       regr_count(CASE WHEN cooling_degree_days > 0 THEN demand_mwh END,
                  CASE WHEN cooling_degree_days > 0 THEN cooling_degree_days END) AS cooling_days
FROM fact GROUP BY area_code
