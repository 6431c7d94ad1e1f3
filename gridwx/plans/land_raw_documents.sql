-- One row per valid landed document with the size of its value list.
-- uses: valid_docs
SELECT doc_id, source, area_code, month, extracted_at,
       CAST(coalesce(CASE source
           WHEN 'grid_demand' THEN json_array_length(json_extract(payload, '$.included[0].attributes.values'))
           WHEN 'grid_generation' THEN json_array_length(json_extract(payload, '$.included'))
           ELSE json_array_length(payload) END, 0) AS BIGINT) AS values_count
FROM valid_docs
