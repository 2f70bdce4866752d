-- Close-rule net sales per day in four type columns and a total over all types.
WITH active AS (
  SELECT DISTINCT rtrim(upper(store_id)) AS store_id FROM stores WHERE active = 1
), counted AS (
  SELECT sale_id, rtrim(upper(store_id)) AS store_id, sale_date, rtrim(upper(sale_type)) AS sale_type, amount,
         CASE WHEN rtrim(upper(store_id)) = 'TC18' AND sale_date < DATE '2014-01-01' THEN 1.11 ELSE 1.16 END AS divisor
  FROM sale_tickets
  WHERE rtrim(upper(store_id)) IN (SELECT store_id FROM active)
    AND rtrim(upper(store_id)) NOT LIKE 'TCI%' AND rtrim(upper(store_id)) NOT IN ('TC00', 'TC43', 'TC96', 'TC99')
    AND sale_time_s <= 86400
), signed AS (
  SELECT sale_date AS day, 1 AS sign, store_id, sale_type, CAST(amount AS DOUBLE) / divisor AS net
  FROM counted WHERE amount > 0 AND sale_type <> '0A'
  UNION ALL
  SELECT c.cancel_date AS day, -1 AS sign, k.store_id, k.sale_type, -CAST(k.amount AS DOUBLE) / k.divisor AS net
  FROM cancellations c JOIN counted k ON c.sale_id = k.sale_id
  WHERE rtrim(upper(c.cause)) LIKE 'C%'
)
SELECT day,
  CAST(round(coalesce(sum(net) FILTER (WHERE sale_type = '0E'), 0), 2) AS DECIMAL(38, 2)) AS cash,
  CAST(round(coalesce(sum(net) FILTER (WHERE sale_type = '0T'), 0), 2) AS DECIMAL(38, 2)) AS card,
  CAST(round(coalesce(sum(net) FILTER (WHERE sale_type = '1D'), 0), 2) AS DECIMAL(38, 2)) AS direct_credit,
  CAST(round(coalesce(sum(net) FILTER (WHERE sale_type = '1I'), 0), 2) AS DECIMAL(38, 2)) AS payroll_credit,
  CAST(round(coalesce(sum(net), 0), 2) AS DECIMAL(38, 2)) AS total
FROM signed GROUP BY day
