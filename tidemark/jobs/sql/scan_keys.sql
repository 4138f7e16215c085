-- Each key of the invoice lines, once.
SELECT DISTINCT id FROM invoice_lines
