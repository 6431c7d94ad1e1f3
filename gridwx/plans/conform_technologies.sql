-- One name, id and type for all spellings of a technology.
-- uses: silver_generation
WITH titles AS (
    SELECT technology, nfc_normalize(lower(trim(technology))) AS spelling, count(*) AS n,
           count(*) FILTER (lower(trim(renewable_type)) = 'renovable') AS renewable,
           count(*) FILTER (lower(trim(renewable_type)) = 'no-renovable') AS other
    FROM silver_generation GROUP BY technology
)
SELECT technology, common_name, md5(common_name) AS technology_id,
       CASE WHEN sum(renewable) OVER same > sum(other) OVER same THEN 'Renovable'
            WHEN sum(other) OVER same > 0 THEN 'No-Renovable' END AS renewable_type
FROM (SELECT *, first_value(technology) OVER (PARTITION BY spelling ORDER BY n DESC, technology) AS common_name FROM titles)
WINDOW same AS (PARTITION BY spelling)
