-- Both compared days of each intraday run: operations and net before the
-- run's hour, zero when the day has no rows.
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
  SELECT sale_date AS day, sale_time_s, count(*) AS ops, round(sum(CAST(amount AS DOUBLE) / divisor), 2) AS net
  FROM counted
  WHERE amount > 0 AND sale_type <> '0A'
  GROUP BY sale_date, sale_time_s
), reversal_groups AS (
  SELECT c.cancel_date AS day, k.sale_time_s, count(*) AS ops,
         coalesce(round(sum(CAST(k.amount AS DOUBLE) / k.divisor), 2), 0) AS net
  FROM cancellations c JOIN counted k ON c.sale_id = k.sale_id
  WHERE rtrim(upper(c.cause)) LIKE 'C%'
  GROUP BY c.cancel_date, k.sale_time_s
), roles AS (
  SELECT run_id, 'current' AS role, report_day AS day, report_hour FROM cal
  UNION ALL
  SELECT run_id, 'prior', prior_day, report_hour FROM cal
)
SELECT r.run_id, r.role, r.day,
  CAST(coalesce((SELECT sum(ops) FROM sale_groups s WHERE s.day = r.day AND s.sale_time_s < 3600 * r.report_hour), 0)
     - coalesce((SELECT sum(ops) FROM reversal_groups g WHERE g.day = r.day AND g.sale_time_s < 3600 * r.report_hour), 0)
     AS BIGINT) AS operations,
  CAST(coalesce((SELECT sum(net) FROM sale_groups s WHERE s.day = r.day AND s.sale_time_s < 3600 * r.report_hour), 0)
     - coalesce((SELECT sum(net) FROM reversal_groups g WHERE g.day = r.day AND g.sale_time_s < 3600 * r.report_hour), 0)
     AS DECIMAL(38, 2)) AS net
FROM roles r
