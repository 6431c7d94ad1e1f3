-- Flagship daily fact per area.
-- uses: fact
SELECT * FROM fact
