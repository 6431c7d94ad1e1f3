-- Renewable share per area as a ratio of sums.
-- uses: fact
SELECT area_code,
       CASE WHEN sum(total_mwh) <> 0 THEN 100.0 * sum(coalesce(renewable_mwh, 0.0)) / sum(total_mwh) END
           AS renewable_share_pct
FROM fact GROUP BY area_code
