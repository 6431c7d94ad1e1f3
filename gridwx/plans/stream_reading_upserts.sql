-- After every reading is processed, the streamed table equals silver demand.
-- uses: silver_demand
SELECT * FROM silver_demand
