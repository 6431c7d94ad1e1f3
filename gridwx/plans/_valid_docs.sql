SELECT doc_id, source_file, area_code, month, source, extracted_at, payload
FROM (
    SELECT doc_id, source_file,
           split_part(source_file, '/', 3) AS area_code,
           regexp_extract(source_file, '/(\d{4}-\d{2})\.json$', 1) AS month,
           json_extract_string(j, '$.source') AS source,
           TRY_CAST(json_extract_string(j, '$.extracted_at') AS TIMESTAMPTZ) AS extracted_at,
           json_extract(j, '$.payload') AS payload
    FROM (SELECT doc_id, source_file, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
          FROM raw_feed_documents)
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
WHERE extracted_at IS NOT NULL
  AND source IN ('grid_demand', 'grid_generation', 'weather_daily')
  AND payload IS NOT NULL AND json_type(payload) <> 'NULL'
