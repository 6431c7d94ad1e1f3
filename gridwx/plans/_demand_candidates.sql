-- uses: valid_docs
SELECT area_code, day, demand_mwh, value, extracted_at, doc_id, pos
FROM (
    SELECT area_code, extracted_at, doc_id, pos,
           TRY_CAST(substr(json_extract_string(v, '$.datetime'), 1, 10) AS DATE) AS day,
           TRY_CAST(json_extract_string(v, '$.value') AS DOUBLE) AS demand_mwh,
           json_extract_string(v, '$.value') AS value
    FROM (
        SELECT area_code, extracted_at, doc_id, generate_subscripts(arr, 1) AS pos, unnest(arr) AS v
        FROM (SELECT area_code, extracted_at, doc_id,
                     TRY_CAST(json_extract(payload, '$.included[0].attributes.values') AS JSON[]) AS arr
              FROM valid_docs WHERE source = 'grid_demand')
    )
)
WHERE day IS NOT NULL
