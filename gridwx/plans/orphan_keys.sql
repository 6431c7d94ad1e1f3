-- Child values with no parent area.
SELECT 'weather_sites.area_id' AS child, CAST(area_id AS VARCHAR) AS child_value, count(*) AS rows
FROM weather_sites WHERE area_id IS NOT NULL AND area_id NOT IN (SELECT area_id FROM grid_areas) GROUP BY area_id
UNION ALL
SELECT 'grid_areas.parent_area_id', CAST(parent_area_id AS VARCHAR), count(*)
FROM grid_areas WHERE parent_area_id IS NOT NULL AND parent_area_id NOT IN (SELECT area_id FROM grid_areas)
GROUP BY parent_area_id
UNION ALL
SELECT 'demand_readings.area_code', area_code, count(*)
FROM demand_readings WHERE area_code IS NOT NULL
  AND area_code NOT IN (SELECT area_code FROM grid_areas WHERE area_code IS NOT NULL) GROUP BY area_code
UNION ALL
SELECT 'generation_readings.area_code', area_code, count(*)
FROM generation_readings WHERE area_code IS NOT NULL
  AND area_code NOT IN (SELECT area_code FROM grid_areas WHERE area_code IS NOT NULL) GROUP BY area_code
