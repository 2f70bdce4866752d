-- Days from business date to load date, per table and business date.
WITH rows AS (
  SELECT 'sale_tickets' AS table_name, sale_date AS business_date,
         date_diff('day', sale_date, CAST(loaded_at AS DATE)) AS late FROM sale_tickets
  UNION ALL
  SELECT 'cancellations', cancel_date, date_diff('day', cancel_date, CAST(loaded_at AS DATE)) FROM cancellations
  UNION ALL
  SELECT 'payments', pay_date, date_diff('day', pay_date, CAST(loaded_at AS DATE)) FROM payments
)
SELECT table_name, business_date, count(*) AS rows, count(*) FILTER (WHERE late >= 1) AS late_rows,
       CAST(max(late) AS INTEGER) AS max_lateness_days
FROM rows GROUP BY 1, 2
