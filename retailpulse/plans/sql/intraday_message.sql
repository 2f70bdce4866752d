-- The chat text of each intraday run: hour, legend, both years' totals and
-- the variation line with its percent rules.
WITH runs AS (
  SELECT run_id, any_value(basis) AS basis, any_value(as_of) AS as_of
  FROM report_runs WHERE report = 'intraday' GROUP BY run_id
), cal AS (
  SELECT run_id,
         CAST(as_of AS DATE) AS report_day,
         CAST(hour(as_of) AS INTEGER) AS report_hour,
         CASE basis
           WHEN 'weekday' THEN CAST(CAST(as_of AS DATE) - INTERVAL 364 DAY AS DATE)
           WHEN 'calendar' THEN CAST(CAST(as_of AS DATE) - INTERVAL 1 YEAR AS DATE)
         END AS prior_day
  FROM runs
), active AS (
  SELECT DISTINCT rtrim(upper(store_id)) AS store_id FROM stores WHERE active = 1
), counted AS (
  SELECT sale_id, rtrim(upper(store_id)) AS store_id, sale_date, sale_time_s,
         rtrim(upper(sale_type)) AS sale_type, amount,
         CASE WHEN rtrim(upper(store_id)) = 'TC18' AND sale_date < DATE '2014-01-01' THEN 1.11 ELSE 1.16 END AS divisor
  FROM sale_tickets
  WHERE rtrim(upper(store_id)) IN (SELECT store_id FROM active)
    AND rtrim(upper(store_id)) NOT LIKE 'TCI%'
    AND rtrim(upper(store_id)) NOT IN ('TC00', 'TC43', 'TC96', 'TC99')
    AND sale_time_s IS NOT NULL
), sale_groups AS (
  SELECT sale_date AS day, sale_time_s, round(sum(CAST(amount AS DOUBLE) / divisor), 2) AS net
  FROM counted
  WHERE amount > 0 AND sale_type <> '0A'
  GROUP BY sale_date, sale_time_s
), reversal_groups AS (
  SELECT c.cancel_date AS day, k.sale_time_s, round(sum(CAST(k.amount AS DOUBLE) / k.divisor), 2) AS net
  FROM cancellations c JOIN counted k ON c.sale_id = k.sale_id
  WHERE rtrim(upper(c.cause)) LIKE 'C%'
  GROUP BY c.cancel_date, k.sale_time_s
), figures AS (
  SELECT cal.*,
    coalesce((SELECT sum(net) FROM sale_groups s
              WHERE s.day = cal.report_day AND s.sale_time_s < 3600 * cal.report_hour), 0)
    - coalesce((SELECT sum(net) FROM reversal_groups r
                WHERE r.day = cal.report_day AND r.sale_time_s < 3600 * cal.report_hour), 0) AS current_net,
    coalesce((SELECT sum(net) FROM sale_groups s
              WHERE s.day = cal.prior_day AND s.sale_time_s < 3600 * cal.report_hour), 0)
    - coalesce((SELECT sum(net) FROM reversal_groups r
                WHERE r.day = cal.prior_day AND r.sale_time_s < 3600 * cal.report_hour), 0) AS prior_net
  FROM cal
), totals AS (
  SELECT run_id, report_day, prior_day, report_hour,
         (SELECT basis FROM runs r WHERE r.run_id = figures.run_id) AS basis,
         CAST(current_net AS DECIMAL(38, 2)) AS cur, CAST(prior_net AS DECIMAL(38, 2)) AS pri
  FROM figures
), texts AS (
  SELECT *, cur - pri AS delta,
         CASE WHEN pri = 0 THEN NULL ELSE (CAST(cur AS DOUBLE) / CAST(pri AS DOUBLE) - 1) * 100 END AS pct,
         CAST((dayofyear(report_day + CAST(3 - dayofweek(report_day) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week
  FROM totals
)
SELECT run_id,
  concat_ws(chr(10),
    'A las ' || report_hour || ' horas',
    CASE basis WHEN 'weekday' THEN 'Del mismo dia en la semana ' || week || ' del anio'
               WHEN 'calendar' THEN 'Del mismo dia del calendario' END,
    'Venta ' || year(prior_day) || ' $ ' || format('{:,.2f}', pri),
    'Venta ' || year(report_day) || ' $ ' || format('{:,.2f}', cur),
    CASE WHEN pct IS NULL AND cur >= 0 THEN NULL
         ELSE 'Variacion  $ ' || format('{:,.2f}', delta)
              || CASE WHEN cur >= 0 AND pri >= 0 AND pct IS NOT NULL
                      THEN ' (' || CASE WHEN delta > 0 THEN '+' ELSE '' END || format('{:,.2f}', round(pct, 2)) || ') %'
                      ELSE '' END
    END) AS message
FROM texts
