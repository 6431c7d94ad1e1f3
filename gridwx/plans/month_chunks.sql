-- Month pieces of each run's range.
WITH r AS (
    SELECT DISTINCT run_id, range_start, range_end,
           CAST(CAST(timezone('UTC', run_ts) AS DATE) - INTERVAL 1 DAY AS DATE) AS target_day
    FROM refresh_runs
),
ranges AS (
    SELECT run_id, range_start AS s, range_end AS e FROM r WHERE range_start IS NOT NULL AND range_end IS NOT NULL
    UNION ALL
    SELECT run_id, CAST(date_trunc('month', target_day - INTERVAL 7 DAY) AS DATE), target_day
    FROM r WHERE range_start IS NULL AND range_end IS NULL
)
SELECT run_id, CAST(greatest(CAST(m.m AS DATE), s) AS DATE) AS chunk_start,
       CAST(least(CAST(last_day(m.m) AS DATE), e) AS DATE) AS chunk_end
FROM ranges, generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH) m(m)
WHERE s <= e
