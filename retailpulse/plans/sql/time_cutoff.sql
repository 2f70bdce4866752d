-- Tickets before 13:00 (intraday form, hour 13) and up to 24:00:00 (close form).
SELECT sale_id, store_id, sale_date, sale_time_s, sale_type, amount, 13 AS cutoff_hour
FROM sale_tickets WHERE sale_time_s < 3600 * 13
UNION ALL
SELECT sale_id, store_id, sale_date, sale_time_s, sale_type, amount, CAST(NULL AS INTEGER)
FROM sale_tickets WHERE sale_time_s <= 86400
