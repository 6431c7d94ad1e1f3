-- The smallest look back whose refresh window holds each value's day, found by trying them all.
-- uses: silver_demand, silver_generation, silver_weather
WITH stamped AS (
    SELECT 'grid_demand' AS source, day, CAST(extracted_at AS DATE) - 1 AS target FROM silver_demand
    UNION ALL SELECT 'grid_generation', day, CAST(extracted_at AS DATE) - 1 FROM silver_generation
    UNION ALL SELECT 'weather_daily', day, CAST(extracted_at AS DATE) - 1 FROM silver_weather
),
pairs AS (SELECT source, day, target, count(*) AS n FROM stamped WHERE day <= target GROUP BY ALL),
needs AS (
    SELECT p.source, p.n, (SELECT min(k.k) FROM range(0, 1500) k(k)
                           WHERE date_trunc('month', p.target - CAST(k.k AS INTEGER)) <= p.day) AS lookback_days
    FROM pairs p
)
SELECT source, lookback_days, CAST(sum(n) AS BIGINT) AS value_count,
       100.0 * sum(sum(n)) OVER (PARTITION BY source ORDER BY lookback_days) / sum(sum(n)) OVER (PARTITION BY source) AS covered_pct
FROM needs
GROUP BY source, lookback_days
