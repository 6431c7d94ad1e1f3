-- uses: generation_candidates
SELECT area_code, day, technology, renewable_type, generation_mwh, mix_share, extracted_at
FROM generation_candidates
QUALIFY row_number() OVER (PARTITION BY area_code, day, technology ORDER BY extracted_at DESC, doc_id DESC, pos DESC) = 1
