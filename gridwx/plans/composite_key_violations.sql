-- Repeated (area, day, technology, stamp) among distinct deliveries.
SELECT area_code, day, technology, extracted_at, count(*) AS rows
FROM (SELECT DISTINCT reading_id, area_code, TRY_CAST(substr(reading_time, 1, 10) AS DATE) AS day, technology,
             extracted_at FROM generation_readings)
GROUP BY ALL HAVING count(*) > 1
