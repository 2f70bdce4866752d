-- Dense hour grid per day: intraday net in each hour and the running total through it.
WITH active AS (
  SELECT DISTINCT rtrim(upper(store_id)) AS store_id FROM stores WHERE active = 1
), counted AS (
  SELECT sale_id, sale_date, sale_time_s, rtrim(upper(sale_type)) AS sale_type, amount,
         CASE WHEN rtrim(upper(store_id)) = 'TC18' AND sale_date < DATE '2014-01-01' THEN 1.11 ELSE 1.16 END AS divisor
  FROM sale_tickets
  WHERE rtrim(upper(store_id)) IN (SELECT store_id FROM active)
    AND rtrim(upper(store_id)) NOT LIKE 'TCI%' AND rtrim(upper(store_id)) NOT IN ('TC00', 'TC43', 'TC96', 'TC99')
    AND sale_time_s IS NOT NULL
), groups AS (
  SELECT sale_date AS day, sale_time_s, round(sum(CAST(amount AS DOUBLE) / divisor), 2) AS net
  FROM counted WHERE amount > 0 AND sale_type <> '0A' GROUP BY 1, 2
  UNION ALL
  SELECT c.cancel_date, k.sale_time_s, -round(coalesce(sum(CAST(k.amount AS DOUBLE) / k.divisor), 0), 2)
  FROM cancellations c JOIN counted k ON k.sale_id = c.sale_id
  WHERE rtrim(upper(c.cause)) LIKE 'C%' GROUP BY 1, 2
), hours AS (
  SELECT day, sale_time_s // 3600 AS hour, sum(net) AS net FROM groups GROUP BY 1, 2
), grid AS (
  SELECT d.day, h.hour FROM (SELECT DISTINCT day FROM groups) d CROSS JOIN range(0, 24) h(hour)
)
SELECT g.day, CAST(g.hour AS INTEGER) AS hour,
       CAST(coalesce(h.net, 0) AS DECIMAL(38, 2)) AS hour_net,
       CAST(sum(coalesce(h.net, 0)) OVER (PARTITION BY g.day ORDER BY g.hour) AS DECIMAL(38, 2)) AS running_net
FROM grid g LEFT JOIN hours h ON h.day = g.day AND h.hour = g.hour
