-- Full build of silver weather from raw documents.
-- uses: doc_weather
SELECT * FROM doc_weather
