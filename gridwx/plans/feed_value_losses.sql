-- Raw values that are absent or don't read as a number, by field and month of extraction.
-- uses: demand_candidates, generation_candidates, weather_candidates
WITH sent AS (
    SELECT 'grid_demand' AS source, 'value' AS field, extracted_at, value FROM demand_candidates
    UNION ALL
    SELECT 'grid_generation', 'value', extracted_at, value FROM generation_candidates
    UNION ALL
    SELECT 'grid_generation', 'percentage', extracted_at, percentage FROM generation_candidates
    UNION ALL
    SELECT 'weather_daily', unnest(['temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'precipitation_sum']),
           extracted_at, unnest(sent) FROM weather_candidates
)
SELECT source, field, CAST(date_trunc('month', extracted_at) AS DATE) AS extracted_month, count(*) AS value_count,
       count(*) FILTER (value IS NULL) AS missing_count,
       count(*) FILTER (value IS NOT NULL AND TRY_CAST(value AS DOUBLE) IS NULL) AS unreadable_count
FROM sent
GROUP BY ALL
