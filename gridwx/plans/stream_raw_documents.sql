-- After every document is streamed, silver demand equals the full build.
-- uses: doc_demand
SELECT * FROM doc_demand
