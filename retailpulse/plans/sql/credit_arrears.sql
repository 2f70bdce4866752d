-- Open credit accounts, their balance and arrears at each month end of 2013 and 2014, per store.
WITH months AS (
    SELECT last_day(m)::date AS month_end
    FROM range(DATE '2013-01-01', DATE '2015-01-01', INTERVAL 1 MONTH) r(m)
), accounts AS (
    SELECT c.sale_id, t.store_id, t.sale_date, c.term_weeks, t.amount - c.down_payment AS financed
    FROM credits c
    JOIN (SELECT DISTINCT sale_id, rtrim(upper(store_id), ' ') AS store_id, sale_date, amount FROM sale_tickets) t
        USING (sale_id)
    WHERE c.term_weeks > 0 AND t.amount - c.down_payment > 0
), balances AS (
    SELECT month_end, store_id, financed, term_weeks,
        least((month_end - sale_date) // 7, term_weeks)::hugeint AS weeks,
        coalesce((SELECT sum(principal) FROM payments p
                  WHERE p.sale_id = a.sale_id AND p.pay_date <= month_end), 0) AS paid
    FROM accounts a JOIN months ON sale_date <= month_end
    WHERE NOT EXISTS (SELECT 1 FROM cancellations x WHERE x.sale_id = a.sale_id AND x.cancel_date <= month_end
                      AND rtrim(upper(x.cause), ' ') <> 'A1')
), due AS (
    SELECT *, greatest(
        ((2 * (financed * 100)::hugeint * weeks + term_weeks) // (2 * term_weeks))::decimal(30, 2) / 100 - paid, 0
    )::decimal(30, 2) AS arrears
    FROM balances WHERE paid < financed
)
SELECT month_end, store_id, count(*) AS accounts, sum(financed - paid) AS outstanding,
    count(*) FILTER (WHERE arrears > 0) AS late_accounts, sum(arrears) AS overdue
FROM due GROUP BY ALL
