-- Tickets that count as sales, codes normalised.
SELECT sale_id, rtrim(upper(store_id)) AS store_id, sale_date, sale_time_s, rtrim(upper(sale_type)) AS sale_type, amount
FROM sale_tickets WHERE amount > 0 AND rtrim(upper(sale_type)) <> '0A'
