-- The copy with the changed invoices merged in, and what happened to each row.
WITH batch AS (
    SELECT * FROM invoices WHERE updated_at > TIMESTAMP '2025-02-28 22:59:41.25'
)
SELECT s.id, s.invoice_no, s.status, s.total, s.issued_on, s.note, s.updated_at, c.fax_ref,
       s.channel, if(c.id IS NULL, 'inserted', 'updated') AS action
FROM batch s LEFT JOIN synced_invoices c ON c.id = s.id
UNION ALL
SELECT id, invoice_no, status, total, issued_on, note, updated_at, fax_ref, NULL, 'kept'
FROM synced_invoices ANTI JOIN batch USING (id)
