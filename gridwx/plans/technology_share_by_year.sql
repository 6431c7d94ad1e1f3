-- Yearly technology shares per area and their change from the previous year.
-- uses: silver_generation
WITH sums AS (
    SELECT area_code, CAST(year(day) AS BIGINT) AS year, technology, sum(coalesce(generation_mwh, 0.0)) AS mwh
    FROM silver_generation GROUP BY ALL
),
shared AS (
    SELECT *, CASE WHEN sum(mwh) OVER (PARTITION BY area_code, year) <> 0
                   THEN 100.0 * mwh / sum(mwh) OVER (PARTITION BY area_code, year) END AS share_pct
    FROM sums
)
SELECT area_code, year, technology, mwh / 1000.0 AS gwh, share_pct,
       share_pct - lag(share_pct) OVER (PARTITION BY area_code, technology ORDER BY year) AS share_change_pts
FROM shared
