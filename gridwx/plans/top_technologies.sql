-- Seven largest technologies per area.
-- uses: silver_generation
SELECT area_code, CAST(rank AS INTEGER) AS rank, technology, total_mwh
FROM (
    SELECT area_code, technology, sum(coalesce(generation_mwh, 0.0)) AS total_mwh,
           row_number() OVER (PARTITION BY area_code ORDER BY sum(coalesce(generation_mwh, 0.0)) DESC,
                              technology ASC) AS rank
    FROM silver_generation GROUP BY area_code, technology
)
WHERE rank <= 7
