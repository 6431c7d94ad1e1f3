-- uses: valid_docs
WITH sites AS (
    SELECT extracted_at, doc_id, generate_subscripts(arr, 1) AS spos, unnest(arr) AS s
    FROM (SELECT extracted_at, doc_id, TRY_CAST(payload AS JSON[]) AS arr FROM valid_docs
          WHERE source = 'weather_daily')
),
arrays AS (
    SELECT extracted_at, doc_id, spos, json_extract_string(s, '$.ciudad') AS site_code,
           TRY_CAST(json_extract(s, '$.daily.time') AS JSON[]) AS t,
           TRY_CAST(json_extract(s, '$.daily.temperature_2m_max') AS JSON[]) AS mx,
           TRY_CAST(json_extract(s, '$.daily.temperature_2m_min') AS JSON[]) AS mn,
           TRY_CAST(json_extract(s, '$.daily.temperature_2m_mean') AS JSON[]) AS me,
           TRY_CAST(json_extract(s, '$.daily.precipitation_sum') AS JSON[]) AS pr
    FROM sites
),
positions AS (
    SELECT *, unnest(range(1, greatest(coalesce(len(t), 0), coalesce(len(mx), 0), coalesce(len(mn), 0),
                                       coalesce(len(me), 0), coalesce(len(pr), 0)) + 1)) AS i
    FROM arrays
)
SELECT site_code, day, temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, sent, extracted_at, doc_id, pos
FROM (
    SELECT site_code, TRY_CAST(json_extract_string(t[i], '$') AS DATE) AS day,
           TRY_CAST(json_extract_string(mx[i], '$') AS DOUBLE) AS temp_max_c,
           TRY_CAST(json_extract_string(mn[i], '$') AS DOUBLE) AS temp_min_c,
           TRY_CAST(json_extract_string(me[i], '$') AS DOUBLE) AS temp_mean_c,
           TRY_CAST(json_extract_string(pr[i], '$') AS DOUBLE) AS precipitation_mm,
           [json_extract_string(x, '$') FOR x IN [mx[i], mn[i], me[i], pr[i]]] AS sent,
           extracted_at, doc_id, spos * 1000000 + i AS pos
    FROM positions
)
WHERE day IS NOT NULL AND site_code IS NOT NULL
