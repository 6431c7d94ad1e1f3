-- Weekly top-seven mix plus 'Resto' of the national area.
-- uses: silver_generation
WITH g AS (SELECT * FROM silver_generation WHERE area_code = 'GA-NAT-0000'),
totals AS (
    SELECT technology,
           row_number() OVER (ORDER BY sum(coalesce(generation_mwh, 0.0)) DESC, technology) - 1 AS pos
    FROM g GROUP BY technology
),
weekly AS (
    SELECT CAST(date_trunc('week', g.day) AS DATE) AS week,
           CASE WHEN t.pos < 7 AND g.technology <> 'Resto' THEN g.technology ELSE 'Resto' END AS label,
           CAST(CASE WHEN t.pos < 7 AND g.technology <> 'Resto' THEN t.pos ELSE 7 END AS INTEGER) AS rank, sum(g.generation_mwh) / 1000.0 AS gwh
    FROM g JOIN totals t ON t.technology = g.technology GROUP BY ALL
)
SELECT week, label, gwh, rank,
       sum(gwh) OVER (PARTITION BY week ORDER BY rank ROWS UNBOUNDED PRECEDING) - gwh AS stack_lower,
       sum(gwh) OVER (PARTITION BY week ORDER BY rank ROWS UNBOUNDED PRECEDING) AS stack_upper
FROM weekly
