-- Every ticket with its credit's down payment.
SELECT t.sale_id, t.store_id, t.sale_date, t.sale_time_s, t.sale_type, t.amount, c.down_payment
FROM sale_tickets t LEFT JOIN credits c ON c.sale_id = t.sale_id
