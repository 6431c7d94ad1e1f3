-- Distinct technology and type pairs with the MD5 id of the title.
-- uses: silver_generation
SELECT md5(technology) AS technology_id, technology, renewable_type
FROM (SELECT DISTINCT technology, renewable_type FROM silver_generation)
