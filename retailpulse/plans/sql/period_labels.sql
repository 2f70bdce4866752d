-- Each run's week number, year, printed date and legend line.
WITH runs AS (
  SELECT run_id, any_value(report) AS report, any_value(basis) AS basis, CAST(any_value(as_of) AS DATE) AS d
  FROM report_runs GROUP BY run_id
), labelled AS (
  SELECT *, CAST((dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week,
         strftime(d, '%d/%m/%Y') AS day_text
  FROM runs
)
SELECT run_id, week, year(d) AS year, day_text,
       CASE WHEN report = 'cash_flow' THEN 'FLUJO DE EFECTIVO ' || day_text
            WHEN basis = 'weekday' THEN 'Del mismo dia en la semana ' || week || ' del anio'
            WHEN basis = 'calendar' THEN 'Del mismo dia del calendario' END AS legend
FROM labelled
