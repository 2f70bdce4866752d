-- Close-form signed rows with their net of tax.
WITH active AS (
  SELECT DISTINCT rtrim(upper(store_id)) AS store_id FROM stores WHERE active = 1
), counted AS (
  SELECT sale_id, rtrim(upper(store_id)) AS store_id, sale_date, sale_time_s, rtrim(upper(sale_type)) AS sale_type, amount,
         CASE WHEN rtrim(upper(store_id)) = 'TC18' AND sale_date < DATE '2014-01-01' THEN 1.11 ELSE 1.16 END AS divisor
  FROM sale_tickets
  WHERE rtrim(upper(store_id)) IN (SELECT store_id FROM active)
    AND rtrim(upper(store_id)) NOT LIKE 'TCI%' AND rtrim(upper(store_id)) NOT IN ('TC00', 'TC43', 'TC96', 'TC99')
    AND sale_time_s <= 86400
)
SELECT sale_date AS day, 1 AS sign, sale_id, store_id, sale_type, sale_time_s, CAST(amount AS DOUBLE) / divisor AS net
FROM counted WHERE amount > 0 AND sale_type <> '0A'
UNION ALL
SELECT c.cancel_date, -1, k.sale_id, k.store_id, k.sale_type, k.sale_time_s, -CAST(k.amount AS DOUBLE) / k.divisor
FROM cancellations c JOIN counted k ON k.sale_id = c.sale_id
WHERE rtrim(upper(c.cause)) LIKE 'C%'
