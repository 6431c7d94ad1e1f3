-- With a NULL watermark every valid document qualifies.
-- uses: valid_docs
SELECT doc_id, source, extracted_at FROM valid_docs
