-- Daily close per run: whole-day net sales by payment type for the run day and
-- its comparison day; sums exact, rounded once; a day without rows gives nulls.
WITH runs AS (
  SELECT run_id, any_value(basis) AS basis, any_value(as_of) AS as_of
  FROM report_runs WHERE report = 'close' GROUP BY run_id
), cal AS (
  SELECT run_id, CAST(as_of AS DATE) AS report_day,
         CASE basis
           WHEN 'weekday' THEN CAST(CAST(as_of AS DATE) - INTERVAL 364 DAY AS DATE)
           WHEN 'calendar' THEN CAST(CAST(as_of AS DATE) - INTERVAL 1 YEAR AS DATE)
         END AS prior_day
  FROM runs
), active AS (
  SELECT DISTINCT rtrim(upper(store_id)) AS store_id FROM stores WHERE active = 1
), counted AS (
  SELECT sale_id, sale_date, rtrim(upper(sale_type)) AS sale_type, amount,
         CASE WHEN rtrim(upper(store_id)) = 'TC18' AND sale_date < DATE '2014-01-01' THEN 1.11 ELSE 1.16 END AS divisor
  FROM sale_tickets
  WHERE rtrim(upper(store_id)) IN (SELECT store_id FROM active)
    AND rtrim(upper(store_id)) NOT LIKE 'TCI%'
    AND rtrim(upper(store_id)) NOT IN ('TC00', 'TC43', 'TC96', 'TC99')
    AND sale_time_s <= 86400
), signed AS (
  SELECT sale_date AS day, sale_type, CAST(amount AS DOUBLE) / divisor AS net
  FROM counted WHERE amount > 0 AND sale_type <> '0A'
  UNION ALL
  SELECT c.cancel_date AS day, k.sale_type, -CAST(k.amount AS DOUBLE) / k.divisor AS net
  FROM cancellations c JOIN counted k ON c.sale_id = k.sale_id
  WHERE rtrim(upper(c.cause)) LIKE 'C%'
), days AS (
  SELECT day,
    CAST(round(coalesce(sum(net) FILTER (WHERE sale_type = '0E'), 0), 2) AS DECIMAL(38, 2)) AS cash,
    CAST(round(coalesce(sum(net) FILTER (WHERE sale_type = '0T'), 0), 2) AS DECIMAL(38, 2)) AS card,
    CAST(round(coalesce(sum(net) FILTER (WHERE sale_type = '1D'), 0), 2) AS DECIMAL(38, 2)) AS direct_credit,
    CAST(round(coalesce(sum(net) FILTER (WHERE sale_type = '1I'), 0), 2) AS DECIMAL(38, 2)) AS payroll_credit,
    CAST(round(coalesce(sum(net), 0), 2) AS DECIMAL(38, 2)) AS total
  FROM signed GROUP BY day
)
SELECT cal.run_id, cal.report_day, cal.prior_day,
       p.cash AS prior_cash, p.card AS prior_card, p.direct_credit AS prior_direct_credit,
       p.payroll_credit AS prior_payroll_credit, p.total AS prior_total,
       c.cash, c.card, c.direct_credit, c.payroll_credit, c.total,
       c.total - p.total AS delta,
       CASE WHEN p.total = 0 THEN NULL
            ELSE (CAST(c.total AS DOUBLE) / CAST(p.total AS DOUBLE) - 1) * 100 END AS pct
FROM cal
LEFT JOIN days c ON c.day = cal.report_day
LEFT JOIN days p ON p.day = cal.prior_day
