-- Tickets of active stores, store code normalised.
SELECT t.sale_id, rtrim(upper(t.store_id)) AS store_id, t.sale_date, t.sale_time_s, t.sale_type, t.amount
FROM sale_tickets t
WHERE rtrim(upper(t.store_id)) IN (SELECT rtrim(upper(store_id)) FROM stores WHERE active = 1)
