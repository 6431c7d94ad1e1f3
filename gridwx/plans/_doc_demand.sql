-- uses: demand_candidates
SELECT area_code, day, demand_mwh, extracted_at
FROM demand_candidates
QUALIFY row_number() OVER (PARTITION BY area_code, day ORDER BY extracted_at DESC, doc_id DESC, pos DESC) = 1
