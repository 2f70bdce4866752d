-- Close-rule net per report week (Sunday to Saturday, year of its Wednesday),
-- against the same week number a year earlier.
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
), weeks AS (
  SELECT *, day + CAST(3 - (dayofweek(day)) AS INTEGER) AS wednesday FROM signed
), per_week AS (
  SELECT year(wednesday) AS week_year, CAST((dayofyear(wednesday) - 1) // 7 + 1 AS INTEGER) AS week,
         CAST(round(coalesce(sum(net), 0), 2) AS DECIMAL(38, 2)) AS net,
         sum(sign) AS operations, CAST(count(DISTINCT day) AS INTEGER) AS days
  FROM weeks GROUP BY 1, 2
)
SELECT w.*, p.net AS prior_net
FROM per_week w LEFT JOIN per_week p ON p.week_year = w.week_year - 1 AND p.week = w.week
