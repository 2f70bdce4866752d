-- Payment history per credit account, accounts without payments included.
SELECT c.sale_id, c.down_payment, count(p.sale_id) AS payments,
       CAST(coalesce(sum(p.principal), 0) AS DECIMAL(38, 2)) AS principal,
       CAST(coalesce(sum(p.interest), 0) AS DECIMAL(38, 2)) AS interest,
       min(p.pay_date) AS first_pay, max(p.pay_date) AS last_pay
FROM credits c LEFT JOIN payments p ON p.sale_id = c.sale_id
GROUP BY c.sale_id, c.down_payment
