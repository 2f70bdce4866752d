-- Each run's day, hour and comparison day.
SELECT run_id, CAST(any_value(as_of) AS DATE) AS report_day, CAST(hour(any_value(as_of)) AS INTEGER) AS report_hour,
       CASE any_value(basis)
         WHEN 'weekday' THEN CAST(CAST(any_value(as_of) AS DATE) - INTERVAL 364 DAY AS DATE)
         WHEN 'calendar' THEN CAST(CAST(any_value(as_of) AS DATE) - INTERVAL 1 YEAR AS DATE)
       END AS prior_day
FROM report_runs GROUP BY run_id
