-- Per day of 2014, the ten stores whose close total grew most against 364 days earlier.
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
), totals AS (
  SELECT store_id, day, CAST(round(coalesce(sum(net), 0), 2) AS DECIMAL(38, 2)) AS total
  FROM signed GROUP BY store_id, day
), days AS (
  SELECT DISTINCT day FROM totals WHERE year(day) = 2014
), candidates AS (
  SELECT d.day, t.store_id FROM days d JOIN totals t ON t.day = d.day
  UNION
  SELECT d.day, t.store_id FROM days d JOIN totals t ON t.day = CAST(d.day - INTERVAL 364 DAY AS DATE)
), scored AS (
  SELECT c.day, c.store_id,
         coalesce(cur.total, 0) AS total, coalesce(pri.total, 0) AS prior_total,
         coalesce(cur.total, 0) - coalesce(pri.total, 0) AS growth
  FROM candidates c
  LEFT JOIN totals cur ON cur.store_id = c.store_id AND cur.day = c.day
  LEFT JOIN totals pri ON pri.store_id = c.store_id AND pri.day = CAST(c.day - INTERVAL 364 DAY AS DATE)
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY growth DESC, store_id ASC) AS INTEGER) AS rank
  FROM scored
)
SELECT day, rank, store_id, CAST(total AS DECIMAL(38, 2)) AS total, CAST(prior_total AS DECIMAL(38, 2)) AS prior_total,
       CAST(growth AS DECIMAL(38, 2)) AS growth
FROM ranked WHERE rank <= 10
