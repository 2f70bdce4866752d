-- Ledger rows whose references lead nowhere, one row per check.
SELECT 'cancellation_without_ticket' AS "check", count(*) AS rows
FROM cancellations c WHERE NOT EXISTS (SELECT 1 FROM sale_tickets t WHERE t.sale_id = c.sale_id)
UNION ALL
SELECT 'credit_without_ticket', count(*)
FROM credits c WHERE NOT EXISTS (SELECT 1 FROM sale_tickets t WHERE t.sale_id = c.sale_id)
UNION ALL
SELECT 'payment_without_ticket', count(*)
FROM payments p WHERE NOT EXISTS (SELECT 1 FROM sale_tickets t WHERE t.sale_id = p.sale_id)
UNION ALL
SELECT 'payment_without_credit', count(*)
FROM payments p WHERE NOT EXISTS (SELECT 1 FROM credits c WHERE c.sale_id = p.sale_id)
UNION ALL
SELECT 'ticket_without_store', count(*)
FROM sale_tickets t
WHERE t.store_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM stores s WHERE rtrim(upper(s.store_id)) = rtrim(upper(t.store_id)))
