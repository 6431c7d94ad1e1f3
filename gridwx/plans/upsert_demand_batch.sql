-- A merged batch equals silver demand over all readings.
-- uses: silver_demand
SELECT * FROM silver_demand
