-- Four columns of the lines with a positive quantity created since February.
SELECT id, invoice_id, item, subtotal
FROM invoice_lines
WHERE quantity > 0 AND created_at >= TIMESTAMP '2025-02-01 00:00:00'
