-- A merged batch equals silver weather over all readings.
-- uses: silver_weather
SELECT * FROM silver_weather
