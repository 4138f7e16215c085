-- Counts and amounts of the invoices and of their copy, per day of issue.
WITH s AS (SELECT issued_on, count(*) AS size, sum(total) AS amount FROM invoices GROUP BY 1),
c AS (SELECT issued_on, count(*) AS size, sum(total) AS amount FROM synced_invoices GROUP BY 1)
SELECT coalesce(s.issued_on, c.issued_on) AS issued_on,
       coalesce(s.size, 0) AS source_rows, coalesce(c.size, 0) AS copy_rows,
       coalesce(s.amount, 0)::DECIMAL(22, 2) AS source_total,
       coalesce(c.amount, 0)::DECIMAL(22, 2) AS copy_total,
       source_rows = copy_rows AND source_total = copy_total AS agrees
FROM s FULL JOIN c ON s.issued_on IS NOT DISTINCT FROM c.issued_on
