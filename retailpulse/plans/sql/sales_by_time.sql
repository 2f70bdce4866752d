-- Counted sales per sale date and exact sale time: rows and net rounded to cents.
WITH active AS (
  SELECT DISTINCT rtrim(upper(store_id)) AS store_id FROM stores WHERE active = 1
), counted AS (
  SELECT sale_date, sale_time_s, amount,
         CASE WHEN rtrim(upper(store_id)) = 'TC18' AND sale_date < DATE '2014-01-01' THEN 1.11 ELSE 1.16 END AS divisor
  FROM sale_tickets
  WHERE rtrim(upper(store_id)) IN (SELECT store_id FROM active)
    AND rtrim(upper(store_id)) NOT LIKE 'TCI%' AND rtrim(upper(store_id)) NOT IN ('TC00', 'TC43', 'TC96', 'TC99')
    AND sale_time_s IS NOT NULL AND amount > 0 AND rtrim(upper(sale_type)) <> '0A'
)
SELECT sale_date, sale_time_s, sale_time_s // 3600 AS hour, count(*) AS operations,
       CAST(round(sum(CAST(amount AS DOUBLE) / divisor), 2) AS DECIMAL(38, 2)) AS net
FROM counted GROUP BY sale_date, sale_time_s
