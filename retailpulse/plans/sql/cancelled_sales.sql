-- Each cancellation with every ticket row of its sale.
SELECT c.sale_id, c.cancel_date, c.cause, c.refund_down, c.refund_down_rest, c.refund_principal, c.refund_interest,
       t.store_id, t.sale_date, t.sale_time_s, t.sale_type, t.amount
FROM cancellations c JOIN sale_tickets t ON t.sale_id = c.sale_id
