-- Full build of silver generation from raw documents.
-- uses: doc_generation
SELECT * FROM doc_generation
