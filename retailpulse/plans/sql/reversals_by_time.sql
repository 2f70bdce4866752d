-- Commercial cancellations per cancellation date and original sale time, negated.
WITH active AS (
  SELECT DISTINCT rtrim(upper(store_id)) AS store_id FROM stores WHERE active = 1
), counted AS (
  SELECT sale_id, sale_time_s, amount,
         CASE WHEN rtrim(upper(store_id)) = 'TC18' AND sale_date < DATE '2014-01-01' THEN 1.11 ELSE 1.16 END AS divisor
  FROM sale_tickets
  WHERE rtrim(upper(store_id)) IN (SELECT store_id FROM active)
    AND rtrim(upper(store_id)) NOT LIKE 'TCI%' AND rtrim(upper(store_id)) NOT IN ('TC00', 'TC43', 'TC96', 'TC99')
    AND sale_time_s IS NOT NULL
)
SELECT c.cancel_date, k.sale_time_s, k.sale_time_s // 3600 AS hour, -count(*) AS operations,
       -CAST(round(coalesce(sum(CAST(k.amount AS DOUBLE) / k.divisor), 0), 2) AS DECIMAL(38, 2)) AS net
FROM cancellations c JOIN counted k ON k.sale_id = c.sale_id
WHERE rtrim(upper(c.cause)) LIKE 'C%'
GROUP BY c.cancel_date, k.sale_time_s
