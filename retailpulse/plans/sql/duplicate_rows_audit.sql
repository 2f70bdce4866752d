-- Per table: rows, distinct rows, exact repeats and first-column values seen more than once.
WITH stats AS (
  SELECT 'sale_tickets' AS table_name, (SELECT count(*) FROM sale_tickets) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_tickets)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT sale_id FROM sale_tickets GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
  UNION ALL
  SELECT 'cancellations', (SELECT count(*) FROM cancellations),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM cancellations)),
         (SELECT count(*) FROM (SELECT sale_id FROM cancellations GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'credits', (SELECT count(*) FROM credits),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM credits)),
         (SELECT count(*) FROM (SELECT sale_id FROM credits GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'payments', (SELECT count(*) FROM payments),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
         (SELECT count(*) FROM (SELECT sale_id FROM payments GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'raw_requests', (SELECT count(*) FROM raw_requests),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_requests)),
         (SELECT count(*) FROM (SELECT request_id FROM raw_requests GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'raw_tasks', (SELECT count(*) FROM raw_tasks),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_tasks)),
         (SELECT count(*) FROM (SELECT request_id FROM raw_tasks GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'attempts', (SELECT count(*) FROM attempts),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM attempts)),
         (SELECT count(*) FROM (SELECT request_id FROM attempts GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'acks', (SELECT count(*) FROM acks),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM acks)),
         (SELECT count(*) FROM (SELECT request_id FROM acks GROUP BY 1 HAVING count(*) > 1))
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated, repeated_keys FROM stats
