-- Reading ids delivered more than once.
SELECT 'demand_readings' AS table_name, reading_id, count(*) AS copies FROM demand_readings
GROUP BY reading_id HAVING count(*) > 1
UNION ALL
SELECT 'generation_readings', reading_id, count(*) FROM generation_readings GROUP BY reading_id HAVING count(*) > 1
UNION ALL
SELECT 'weather_readings', reading_id, count(*) FROM weather_readings GROUP BY reading_id HAVING count(*) > 1
