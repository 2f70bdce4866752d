-- Eligible payments with their collection channel and value.
WITH e AS (
  SELECT p.sale_id, p.pay_date, rtrim(upper(p.pay_point)) AS pay_point, p.principal + p.interest AS value,
         rtrim(upper(c.jurisdiction)) AS jurisdiction,
         CASE WHEN rtrim(upper(p.collector)) = '' THEN rtrim(upper(c.collector)) ELSE rtrim(upper(p.collector)) END AS chosen
  FROM payments p JOIN credits c ON c.sale_id = p.sale_id JOIN sale_tickets t ON t.sale_id = p.sale_id
  WHERE rtrim(upper(p.pay_point)) NOT LIKE 'CCI%' AND rtrim(upper(p.pay_point)) <> 'CD02'
    AND rtrim(upper(t.store_id)) LIKE 'TC%'
)
SELECT sale_id, pay_date, pay_point,
       CASE WHEN jurisdiction IS NULL THEN NULL WHEN jurisdiction = 'I' THEN 'adjudicated'
            WHEN chosen IS NULL THEN NULL
            WHEN left(chosen, 1) = 'T' THEN 'store' WHEN left(chosen, 1) = 'G' THEN 'phone'
            WHEN left(chosen, 1) = 'M' THEN 'field' WHEN left(chosen, 1) = 'E' THEN 'extrajudicial'
            WHEN left(chosen, 1) = 'U' THEN 'payroll' ELSE 'prejudicial' END AS bucket,
       value
FROM e
