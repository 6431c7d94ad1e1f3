-- Full build of silver demand from raw documents.
-- uses: doc_demand
SELECT * FROM doc_demand
