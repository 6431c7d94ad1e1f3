-- Area days delivered in several extractions.
WITH r AS (
    SELECT DISTINCT area_code, TRY_CAST(substr(reading_time, 1, 10) AS DATE) AS day, demand_mwh, extracted_at, reading_id
    FROM demand_readings WHERE area_code IS NOT NULL
),
k AS (
    SELECT area_code, day, count(DISTINCT reading_id) AS versions,
           arg_min_null(demand_mwh, [epoch_us(extracted_at), reading_id]) AS first_value,
           arg_max_null(demand_mwh, [epoch_us(extracted_at), reading_id]) AS last_value,
           max(extracted_at) AS last_extracted_at
    FROM r GROUP BY area_code, day
)
SELECT area_code, day, versions, first_value, last_value, last_value - first_value AS change, last_extracted_at,
       CAST(date_diff('day', day, CAST(timezone('UTC', last_extracted_at) AS DATE)) AS BIGINT) AS days_late
FROM k WHERE versions > 1
