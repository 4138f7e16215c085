-- The invoice lines per month of their cursor, those without one first.
SELECT (row_number() OVER load_order)::INT AS chunk_no, *,
       (sum(rows_loaded) OVER load_order)::BIGINT AS rows_total
FROM (
    SELECT date_trunc('month', created_at)::DATE AS month_start,
           count(*) AS rows_loaded, max(created_at) AS mark
    FROM invoice_lines GROUP BY month_start
)
WINDOW load_order AS (ORDER BY month_start NULLS FIRST)
