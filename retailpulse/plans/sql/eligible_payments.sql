-- Payments counted as collections.
SELECT p.sale_id, p.pay_date, p.pay_point, p.collector, p.principal, p.interest,
       c.jurisdiction, c.collector AS credit_collector, t.store_id
FROM payments p JOIN credits c ON c.sale_id = p.sale_id JOIN sale_tickets t ON t.sale_id = p.sale_id
WHERE rtrim(upper(p.pay_point)) NOT LIKE 'CCI%' AND rtrim(upper(p.pay_point)) <> 'CD02'
  AND rtrim(upper(t.store_id)) LIKE 'TC%'
