-- One request per run, chunk, selected source and target.
WITH r AS (
    SELECT DISTINCT run_id, source AS requested, range_start, range_end,
           CAST(CAST(timezone('UTC', run_ts) AS DATE) - INTERVAL 1 DAY AS DATE) AS target_day
    FROM refresh_runs
),
ranges AS (
    SELECT run_id, requested, range_start AS s, range_end AS e FROM r
    WHERE range_start IS NOT NULL AND range_end IS NOT NULL
    UNION ALL
    SELECT run_id, requested, CAST(date_trunc('month', target_day - INTERVAL 7 DAY) AS DATE), target_day
    FROM r WHERE range_start IS NULL AND range_end IS NULL
),
chunks AS (
    SELECT run_id, requested, CAST(greatest(CAST(m.m AS DATE), s) AS DATE) AS chunk_start,
           CAST(least(CAST(last_day(m.m) AS DATE), e) AS DATE) AS chunk_end
    FROM ranges, generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH) m(m)
    WHERE s <= e
),
sel(requested, source) AS (VALUES
    ('all', 'grid_demand'), ('all', 'grid_generation'), ('all', 'weather_daily'),
    ('grid', 'grid_demand'), ('grid', 'grid_generation'), ('weather', 'weather_daily'),
    ('grid_demand', 'grid_demand'), ('grid_generation', 'grid_generation'), ('weather_daily', 'weather_daily')
),
targets AS (
    SELECT DISTINCT 'grid' AS kind, area_code, CAST(NULL AS VARCHAR) AS site_code FROM grid_areas
    UNION ALL
    SELECT 'weather', a.area_code, s.site_code FROM weather_sites s LEFT JOIN grid_areas a ON a.area_id = s.area_id
)
SELECT c.run_id, c.chunk_start, c.chunk_end, sel.source, t.area_code, t.site_code
FROM chunks c JOIN sel ON sel.requested = c.requested
JOIN targets t ON t.kind = CASE WHEN sel.source = 'weather_daily' THEN 'weather' ELSE 'grid' END
