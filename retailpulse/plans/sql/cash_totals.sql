-- Whole-day cash-flow totals for every date some ticket, cancellation or
-- payment is dated: sale-time rows before 24:00:00 plus the day's collections.
WITH cal AS (
  SELECT DISTINCT day AS run_id, day AS report_day, 24 AS report_hour FROM (
    SELECT sale_date AS day FROM sale_tickets UNION ALL SELECT cancel_date FROM cancellations
    UNION ALL SELECT pay_date FROM payments) WHERE day IS NOT NULL
), tk AS (
  SELECT sale_id, rtrim(upper(store_id)) AS store_id, sale_date, sale_time_s,
         rtrim(upper(sale_type)) AS sale_type, amount
  FROM sale_tickets
), bucketed AS (
  SELECT tk.*,
         CASE WHEN sale_type = '0E' THEN 'cash' WHEN sale_type = '0T' THEN 'card'
              WHEN sale_type = '0D' THEN 'cash_balance' WHEN sale_type LIKE '1%' THEN 'down_payments' END AS bucket
  FROM tk
), receipts AS (
  SELECT b.sale_date AS day, b.sale_time_s, b.bucket,
         CASE WHEN b.bucket IN ('cash', 'card') THEN b.amount ELSE cr.down_payment END AS value
  FROM bucketed b LEFT JOIN credits cr ON cr.sale_id = b.sale_id
  WHERE b.bucket IS NOT NULL
), refunds AS (
  SELECT c.cancel_date AS day, b.sale_time_s, b.bucket,
         -(c.refund_down + c.refund_down_rest + c.refund_principal + c.refund_interest) AS value
  FROM cancellations c JOIN bucketed b ON b.sale_id = c.sale_id
  WHERE rtrim(upper(c.cause)) <> 'A1' AND b.bucket IS NOT NULL
), sale_cash AS (
  SELECT * FROM receipts UNION ALL SELECT * FROM refunds
), collections AS (
  SELECT p.pay_date AS day,
         CASE
           WHEN rtrim(upper(cr.jurisdiction)) IS NULL THEN NULL
           WHEN rtrim(upper(cr.jurisdiction)) = 'I' THEN 'adjudicated'
           ELSE (
             SELECT CASE
                      WHEN chosen IS NULL THEN NULL
                      WHEN left(chosen, 1) = 'T' THEN 'store'
                      WHEN left(chosen, 1) = 'G' THEN 'phone'
                      WHEN left(chosen, 1) = 'M' THEN 'field'
                      WHEN left(chosen, 1) = 'E' THEN 'extrajudicial'
                      WHEN left(chosen, 1) = 'U' THEN 'payroll'
                      ELSE 'prejudicial'
                    END
             FROM (SELECT CASE WHEN rtrim(upper(p.collector)) = '' THEN rtrim(upper(cr.collector))
                               ELSE rtrim(upper(p.collector)) END AS chosen)
           )
         END AS bucket,
         p.principal + p.interest AS value
  FROM payments p
  JOIN credits cr ON cr.sale_id = p.sale_id
  JOIN tk t ON t.sale_id = p.sale_id
  WHERE rtrim(upper(p.pay_point)) NOT LIKE 'CCI%' AND rtrim(upper(p.pay_point)) <> 'CD02'
    AND t.store_id LIKE 'TC%'
), sale_part AS (
  SELECT cal.run_id, s.bucket, sum(s.value) AS value
  FROM cal JOIN sale_cash s ON s.day = cal.report_day AND s.sale_time_s < 3600 * cal.report_hour
  GROUP BY cal.run_id, s.bucket
), collect_part AS (
  SELECT cal.run_id, c.bucket, sum(c.value) AS value
  FROM cal JOIN collections c ON c.day = cal.report_day
  GROUP BY cal.run_id, c.bucket
), parts AS (
  SELECT * FROM sale_part UNION ALL SELECT * FROM collect_part
), wide AS (
  SELECT cal.run_id, cal.report_day, cal.report_hour,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'cash'), 0) AS DECIMAL(38, 2)) AS cash,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'card'), 0) AS DECIMAL(38, 2)) AS card,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'cash_balance'), 0) AS DECIMAL(38, 2)) AS cash_balance,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'down_payments'), 0) AS DECIMAL(38, 2)) AS down_payments,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'store'), 0) AS DECIMAL(38, 2)) AS store,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'phone'), 0) AS DECIMAL(38, 2)) AS phone,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'field'), 0) AS DECIMAL(38, 2)) AS field,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'extrajudicial'), 0) AS DECIMAL(38, 2)) AS extrajudicial,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'prejudicial'), 0) AS DECIMAL(38, 2)) AS prejudicial,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'payroll'), 0) AS DECIMAL(38, 2)) AS payroll,
    CAST(coalesce(sum(value) FILTER (WHERE bucket = 'adjudicated'), 0) AS DECIMAL(38, 2)) AS adjudicated
  FROM cal LEFT JOIN parts p ON p.run_id = cal.run_id
  GROUP BY cal.run_id, cal.report_day, cal.report_hour
)
SELECT report_day AS day, cash, card, cash_balance, down_payments, store, phone, field, extrajudicial,
       prejudicial, payroll, adjudicated, cash + card + cash_balance + down_payments + store + phone + field + extrajudicial
          + prejudicial + payroll + adjudicated AS total
FROM wide
