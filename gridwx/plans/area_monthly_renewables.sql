-- Renewable percentage per area and month.
-- uses: fact
SELECT area_code, CAST(date_trunc('month', day) AS DATE) AS month,
       CASE WHEN sum(total_mwh) <> 0 THEN 100.0 * sum(renewable_mwh) / sum(total_mwh) END AS pct_renewable
FROM fact GROUP BY ALL
