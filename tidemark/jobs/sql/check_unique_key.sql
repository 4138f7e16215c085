-- The values of (invoice_id, line_no) that are incomplete or repeated.
SELECT invoice_id, line_no, count(*) AS row_count,
       if(invoice_id IS NULL OR line_no IS NULL, 'null_key', 'duplicate') AS problem
FROM invoice_lines
GROUP BY invoice_id, line_no
HAVING row_count > 1 OR problem = 'null_key'
