-- Renewable and total generation per area and day.
-- uses: area_generation
SELECT * FROM area_generation
