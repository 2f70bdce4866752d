-- Tickets of stores inside the shipped scope, codes normalised.
SELECT sale_id, rtrim(upper(store_id)) AS store_id, sale_date, sale_time_s, rtrim(upper(sale_type)) AS sale_type, amount
FROM sale_tickets
WHERE rtrim(upper(store_id)) NOT LIKE 'TCI%' AND rtrim(upper(store_id)) NOT IN ('TC00', 'TC43', 'TC96', 'TC99')
