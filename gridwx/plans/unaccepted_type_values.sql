-- Renewable types other than the two accepted ones.
-- uses: silver_generation
SELECT renewable_type, count(*) AS rows FROM silver_generation
WHERE renewable_type IS NOT NULL AND renewable_type NOT IN ('Renovable', 'No-Renovable')
GROUP BY renewable_type
