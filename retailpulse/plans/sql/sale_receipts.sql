-- Cash taken at sale per ticket, by bucket.
WITH b AS (
  SELECT sale_id, sale_date, sale_time_s, amount,
         CASE WHEN rtrim(upper(sale_type)) = '0E' THEN 'cash' WHEN rtrim(upper(sale_type)) = '0T' THEN 'card'
              WHEN rtrim(upper(sale_type)) = '0D' THEN 'cash_balance'
              WHEN rtrim(upper(sale_type)) LIKE '1%' THEN 'down_payments' END AS bucket
  FROM sale_tickets
)
SELECT b.sale_id, b.sale_date, b.sale_time_s, b.bucket,
       CASE WHEN b.bucket IN ('cash', 'card') THEN b.amount ELSE c.down_payment END AS value
FROM b LEFT JOIN credits c ON c.sale_id = b.sale_id
WHERE b.bucket IS NOT NULL
