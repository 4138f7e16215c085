-- Per range of 1,024 ids, both sides' rows and whether every row is in both.
WITH both_sides AS (
    SELECT id, invoice_no, status, total, issued_on, note, updated_at, 1 AS side FROM invoices
    UNION ALL
    SELECT id, invoice_no, status, total, issued_on, note, updated_at, -1 FROM synced_invoices
),
versions AS (
    SELECT id, sum(side) AS balance FROM both_sides
    GROUP BY id, invoice_no, status, total, issued_on, note, updated_at
)
SELECT id & -1024 AS range_start, count(*) FILTER (balance >= 0) AS source_rows,
       count(*) FILTER (balance <= 0) AS copy_rows, bool_and(balance = 0) AS agrees
FROM versions
GROUP BY range_start
