-- Rows of each exported gold table.
-- uses: calendar, silver_generation, fact
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM calendar
UNION ALL SELECT 'dim_technology', count(*) FROM (SELECT DISTINCT technology, renewable_type FROM silver_generation)
UNION ALL SELECT 'fact_generation', count(*) FROM silver_generation
UNION ALL SELECT 'fact_demand_weather', count(*) FROM fact
