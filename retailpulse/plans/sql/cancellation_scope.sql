-- Cancellations per purpose: commercial causes for sales, all but A1 for cash.
SELECT 'sales' AS purpose, sale_id, cancel_date, rtrim(upper(cause)) AS cause,
       refund_down, refund_down_rest, refund_principal, refund_interest
FROM cancellations WHERE rtrim(upper(cause)) LIKE 'C%'
UNION ALL
SELECT 'cash', sale_id, cancel_date, rtrim(upper(cause)), refund_down, refund_down_rest, refund_principal, refund_interest
FROM cancellations WHERE rtrim(upper(cause)) <> 'A1'
