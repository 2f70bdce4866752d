-- Raw instalment intake per normalised reception point and month.
SELECT rtrim(upper(pay_point)) AS pay_point, year(pay_date) AS year, month(pay_date) AS month,
       count(*) AS payments,
       CAST(coalesce(sum(principal), 0) AS DECIMAL(38, 2)) AS principal,
       CAST(coalesce(sum(interest), 0) AS DECIMAL(38, 2)) AS interest,
       count(DISTINCT sale_id) AS accounts
FROM payments GROUP BY 1, 2, 3
