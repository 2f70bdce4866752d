-- Gross, net and tax per store, year and tax rate over eligible tickets of active stores.
WITH active AS (
  SELECT DISTINCT rtrim(upper(store_id)) AS store_id FROM stores WHERE active = 1
), t AS (
  SELECT rtrim(upper(store_id)) AS store_id, sale_date, amount,
         CASE WHEN rtrim(upper(store_id)) = 'TC18' AND sale_date < DATE '2014-01-01' THEN 11 ELSE 16 END AS rate
  FROM sale_tickets
  WHERE amount > 0 AND rtrim(upper(sale_type)) <> '0A' AND rtrim(upper(store_id)) IN (SELECT store_id FROM active)
), g AS (
  SELECT store_id, year(sale_date) AS year, rate, sum(amount) AS gross, count(*) AS tickets FROM t GROUP BY 1, 2, 3
)
SELECT store_id, year, rate, CAST(gross AS DECIMAL(38, 2)) AS gross,
       CAST(round(CAST(gross AS DOUBLE) / (1 + rate / 100.0), 2) AS DECIMAL(38, 2)) AS net,
       CAST(gross AS DECIMAL(38, 2)) - CAST(round(CAST(gross AS DOUBLE) / (1 + rate / 100.0), 2) AS DECIMAL(38, 2)) AS tax,
       tickets
FROM g
