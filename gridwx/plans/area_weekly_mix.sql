-- Weekly top-seven mix plus 'Resto' for every area.
-- uses: silver_generation
WITH totals AS (
    SELECT area_code, technology,
           row_number() OVER (PARTITION BY area_code ORDER BY sum(coalesce(generation_mwh, 0.0)) DESC, technology)
               - 1 AS pos
    FROM silver_generation GROUP BY area_code, technology
),
labelled AS (
    SELECT g.area_code, CAST(date_trunc('week', g.day) AS DATE) AS week,
           CASE WHEN t.pos < 7 AND g.technology <> 'Resto' THEN g.technology ELSE 'Resto' END AS label,
           CAST(CASE WHEN t.pos < 7 AND g.technology <> 'Resto' THEN t.pos ELSE 7 END AS INTEGER) AS rank, g.generation_mwh
    FROM silver_generation g JOIN totals t ON t.area_code = g.area_code AND t.technology = g.technology
),
weekly AS (
    SELECT area_code, week, label, rank, sum(generation_mwh) / 1000.0 AS gwh FROM labelled GROUP BY ALL
)
SELECT area_code, week, label, gwh, rank,
       sum(gwh) OVER (PARTITION BY area_code, week ORDER BY rank ROWS UNBOUNDED PRECEDING) - gwh AS stack_lower,
       sum(gwh) OVER (PARTITION BY area_code, week ORDER BY rank ROWS UNBOUNDED PRECEDING) AS stack_upper
FROM weekly
