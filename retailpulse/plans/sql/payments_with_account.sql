-- Each payment with its credit account and every ticket row of its sale.
SELECT p.sale_id, p.pay_date, p.pay_point, p.collector, p.principal, p.interest,
       c.jurisdiction, c.collector AS credit_collector, c.down_payment, t.store_id, t.sale_type
FROM payments p JOIN credits c ON c.sale_id = p.sale_id JOIN sale_tickets t ON t.sale_id = p.sale_id
