-- Two loads split at the midpoint of the documents' stamps; load 2 replaces load 1 by key.
-- uses: valid_docs, demand_candidates
WITH cutoff AS (
    SELECT min(extracted_at) + (max(extracted_at) - min(extracted_at)) / 2 AS c FROM valid_docs
),
load1 AS (
    SELECT area_code, day, demand_mwh, extracted_at FROM demand_candidates
    WHERE extracted_at < (SELECT c FROM cutoff)
    QUALIFY row_number() OVER (PARTITION BY area_code, day ORDER BY extracted_at DESC, doc_id DESC, pos DESC) = 1
),
watermark AS (SELECT max(extracted_at) AS w FROM load1),
load2 AS (
    SELECT area_code, day, demand_mwh, extracted_at FROM demand_candidates
    WHERE (SELECT w FROM watermark) IS NULL OR extracted_at > (SELECT w FROM watermark)
    QUALIFY row_number() OVER (PARTITION BY area_code, day ORDER BY extracted_at DESC, doc_id DESC, pos DESC) = 1
)
SELECT * FROM load1 l WHERE NOT EXISTS (SELECT 1 FROM load2 b WHERE b.area_code IS NOT DISTINCT FROM l.area_code AND b.day IS NOT DISTINCT FROM l.day)
UNION ALL
SELECT * FROM load2
