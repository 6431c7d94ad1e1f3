-- Technologies listed under more than one renewable type.
-- uses: silver_generation
SELECT technology,
       list_sort(list(renewable_type) FILTER (WHERE renewable_type IS NOT NULL)) AS types,
       count(*) AS type_count
FROM (SELECT DISTINCT technology, renewable_type FROM silver_generation)
GROUP BY technology HAVING count(*) >= 2
