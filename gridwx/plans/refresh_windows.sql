-- Target day and refresh window of every run.
SELECT run_id, target_day, CAST(date_trunc('month', target_day - INTERVAL 7 DAY) AS DATE) AS window_start,
       target_day AS window_end
FROM (SELECT DISTINCT run_id, CAST(CAST(timezone('UTC', run_ts) AS DATE) - INTERVAL 1 DAY AS DATE) AS target_day
      FROM refresh_runs)
