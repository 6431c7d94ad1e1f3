-- A merged batch equals silver generation over all readings.
-- uses: silver_generation
SELECT * FROM silver_generation
