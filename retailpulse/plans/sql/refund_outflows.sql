-- Refunds of non-A1 cancellations, negated, in the original sale type's bucket.
WITH b AS (
  SELECT sale_id, sale_time_s,
         CASE WHEN rtrim(upper(sale_type)) = '0E' THEN 'cash' WHEN rtrim(upper(sale_type)) = '0T' THEN 'card'
              WHEN rtrim(upper(sale_type)) = '0D' THEN 'cash_balance'
              WHEN rtrim(upper(sale_type)) LIKE '1%' THEN 'down_payments' END AS bucket
  FROM sale_tickets
)
SELECT c.sale_id, c.cancel_date, b.sale_time_s, b.bucket,
       -(c.refund_down + c.refund_down_rest + c.refund_principal + c.refund_interest) AS value
FROM cancellations c JOIN b ON b.sale_id = c.sale_id
WHERE rtrim(upper(c.cause)) <> 'A1' AND b.bucket IS NOT NULL
