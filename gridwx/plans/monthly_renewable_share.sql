-- Renewable percentage per month of the national area.
-- uses: fact
SELECT CAST(date_trunc('month', day) AS DATE) AS month,
       CASE WHEN sum(total_mwh) <> 0 THEN 100.0 * sum(renewable_mwh) / sum(total_mwh) END AS pct_renewable
FROM fact WHERE area_code = 'GA-NAT-0000'
GROUP BY 1 ORDER BY 1
