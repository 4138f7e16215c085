-- The lines whose invoice the copy lacks, and why.
SELECT id, invoice_id, subtotal,
       CASE WHEN invoice_id IS NULL THEN 'no_reference'
            WHEN invoice_id IN (SELECT id FROM invoices) THEN 'not_synced'
            ELSE 'not_in_source' END AS cause
FROM invoice_lines l
WHERE NOT EXISTS (SELECT 1 FROM synced_invoices c WHERE c.id = l.invoice_id)
