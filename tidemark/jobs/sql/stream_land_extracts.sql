-- Each extracted row, once.
SELECT DISTINCT * FROM invoice_extracts
