-- Share of each store's monthly sales (distinct tickets) later cancelled for commercial reasons.
WITH active AS (
  SELECT DISTINCT rtrim(upper(store_id)) AS store_id FROM stores WHERE active = 1
), sales AS (
  SELECT DISTINCT sale_id, rtrim(upper(store_id)) AS store_id, sale_date
  FROM sale_tickets
  WHERE amount > 0 AND rtrim(upper(sale_type)) <> '0A'
    AND rtrim(upper(store_id)) IN (SELECT store_id FROM active)
), cancelled AS (
  SELECT DISTINCT sale_id FROM cancellations WHERE rtrim(upper(cause)) LIKE 'C%'
)
SELECT s.store_id, year(s.sale_date) AS year, month(s.sale_date) AS month,
       count(DISTINCT s.sale_id) AS sales,
       count(DISTINCT s.sale_id) FILTER (WHERE c.sale_id IS NOT NULL) AS cancelled,
       count(DISTINCT s.sale_id) FILTER (WHERE c.sale_id IS NOT NULL) / count(DISTINCT s.sale_id) AS rate
FROM sales s LEFT JOIN cancelled c ON c.sale_id = s.sale_id
GROUP BY 1, 2, 3
