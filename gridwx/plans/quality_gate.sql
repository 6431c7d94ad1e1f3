-- The sixteen rules with failure counts and status.
-- uses: silver_demand, silver_generation, silver_weather, calendar, fact
WITH dim_technology AS (
    SELECT md5(technology) AS technology_id, technology, renewable_type
    FROM (SELECT DISTINCT technology, renewable_type FROM silver_generation)
),
counts(table_name, check_name, failures, severity) AS (
    SELECT 'silver_demand', 'key_unique',
           (SELECT count(*) FROM (SELECT 1 FROM silver_demand GROUP BY area_code, day HAVING count(*) > 1)), 'error'
    UNION ALL SELECT 'silver_demand', 'day_not_null', (SELECT count(*) FROM silver_demand WHERE day IS NULL), 'error'
    UNION ALL SELECT 'silver_demand', 'demand_not_null',
           (SELECT count(*) FROM silver_demand WHERE demand_mwh IS NULL), 'error'
    UNION ALL SELECT 'silver_demand', 'demand_positive',
           (SELECT count(*) FROM silver_demand WHERE demand_mwh <= 0), 'error'
    UNION ALL SELECT 'silver_generation', 'key_unique',
           (SELECT count(*) FROM (SELECT 1 FROM silver_generation GROUP BY area_code, day, technology
                                  HAVING count(*) > 1)), 'error'
    UNION ALL SELECT 'silver_generation', 'type_accepted',
           (SELECT count(DISTINCT renewable_type) FROM silver_generation
            WHERE renewable_type IS NOT NULL AND renewable_type NOT IN ('Renovable', 'No-Renovable')), 'warn'
    UNION ALL SELECT 'silver_weather', 'key_unique',
           (SELECT count(*) FROM (SELECT 1 FROM silver_weather GROUP BY site_code, day HAVING count(*) > 1)), 'error'
    UNION ALL SELECT 'silver_weather', 'temp_mean_range',
           (SELECT count(*) FROM silver_weather WHERE temp_mean_c < -20 OR temp_mean_c > 50), 'error'
    UNION ALL SELECT 'dim_date', 'day_unique',
           (SELECT count(*) FROM (SELECT 1 FROM calendar WHERE day IS NOT NULL GROUP BY day HAVING count(*) > 1)),
           'error'
    UNION ALL SELECT 'dim_date', 'day_not_null', (SELECT count(*) FROM calendar WHERE day IS NULL), 'error'
    UNION ALL SELECT 'dim_technology', 'id_unique',
           (SELECT count(*) FROM (SELECT 1 FROM dim_technology WHERE technology_id IS NOT NULL
                                  GROUP BY technology_id HAVING count(*) > 1)), 'error'
    UNION ALL SELECT 'dim_technology', 'id_not_null',
           (SELECT count(*) FROM dim_technology WHERE technology_id IS NULL), 'error'
    UNION ALL SELECT 'fact_demand_weather', 'key_unique',
           (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY area_code, day HAVING count(*) > 1)), 'error'
    UNION ALL SELECT 'fact_demand_weather', 'day_not_null', (SELECT count(*) FROM fact WHERE day IS NULL), 'error'
    UNION ALL SELECT 'fact_demand_weather', 'day_in_dim_date',
           (SELECT count(*) FROM fact WHERE day IS NOT NULL AND day NOT IN (SELECT day FROM calendar)), 'error'
    UNION ALL SELECT 'fact_generation', 'technology_in_dim',
           (SELECT count(*) FROM silver_generation
            WHERE md5(technology) NOT IN (SELECT technology_id FROM dim_technology)), 'error'
)
SELECT table_name, check_name, CAST(failures AS BIGINT) AS failures, severity,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts
