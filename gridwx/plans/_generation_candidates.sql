-- uses: valid_docs
WITH series AS (
    SELECT area_code, extracted_at, doc_id, generate_subscripts(arr, 1) AS spos, unnest(arr) AS s
    FROM (SELECT area_code, extracted_at, doc_id, TRY_CAST(json_extract(payload, '$.included') AS JSON[]) AS arr
          FROM valid_docs WHERE source = 'grid_generation')
),
named AS (
    SELECT area_code, extracted_at, doc_id, spos,
           json_extract_string(s, '$.attributes.title') AS technology,
           json_extract_string(s, '$.attributes.type') AS renewable_type,
           TRY_CAST(json_extract(s, '$.attributes.values') AS JSON[]) AS vals
    FROM series
),
vals AS (
    SELECT area_code, extracted_at, doc_id, spos, technology, renewable_type,
           generate_subscripts(vals, 1) AS vpos, unnest(vals) AS v
    FROM named
    WHERE technology IS NOT NULL AND lower(technology) NOT LIKE '%total%'
)
SELECT area_code, day, technology, renewable_type, generation_mwh, mix_share, value, percentage, extracted_at, doc_id, pos
FROM (
    SELECT area_code, TRY_CAST(substr(json_extract_string(v, '$.datetime'), 1, 10) AS DATE) AS day,
           technology, renewable_type,
           TRY_CAST(json_extract_string(v, '$.value') AS DOUBLE) AS generation_mwh,
           TRY_CAST(json_extract_string(v, '$.percentage') AS DOUBLE) AS mix_share,
           json_extract_string(v, '$.value') AS value, json_extract_string(v, '$.percentage') AS percentage,
           extracted_at, doc_id, spos * 1000000 + vpos AS pos
    FROM vals
)
WHERE day IS NOT NULL
