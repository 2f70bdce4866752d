-- Each ticket's amount without sales tax.
SELECT sale_id, rtrim(upper(store_id)) AS store_id, sale_date, amount,
       CAST(amount AS DOUBLE) / CASE WHEN rtrim(upper(store_id)) = 'TC18' AND sale_date < DATE '2014-01-01'
                                     THEN 1.11 ELSE 1.16 END AS net
FROM sale_tickets
