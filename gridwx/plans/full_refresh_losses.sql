-- Silver rows whose document is no longer the current version of its file.
-- uses: demand_candidates, generation_candidates, weather_candidates
WITH kept AS (
    SELECT doc_id, day FROM demand_candidates
    QUALIFY row_number() OVER (PARTITION BY area_code, day ORDER BY extracted_at DESC, doc_id DESC, pos DESC) = 1
    UNION ALL
    SELECT doc_id, day FROM generation_candidates
    QUALIFY row_number() OVER (PARTITION BY area_code, day, technology ORDER BY extracted_at DESC, doc_id DESC) = 1
    UNION ALL
    SELECT doc_id, day FROM weather_candidates
    QUALIFY row_number() OVER (PARTITION BY site_code, day ORDER BY extracted_at DESC, doc_id DESC) = 1
),
ranked AS (
    SELECT doc_id, source, source_file, row_number() OVER (PARTITION BY source_file ORDER BY extracted_at DESC, doc_id DESC) AS age
    FROM valid_docs
)
SELECT r.source, r.source_file, count(*) AS rows_at_risk, min(k.day) AS first_day, max(k.day) AS last_day
FROM kept k JOIN ranked r ON r.doc_id = k.doc_id
WHERE r.age > 1
GROUP BY r.source, r.source_file
