-- The invoices that differ from the copy although their cursor is not past the mark.
SELECT s.id, if(c.id IS NULL, 'insert', 'update') AS change,
       CASE WHEN s.updated_at IS NULL THEN 'null_cursor'
            WHEN s.updated_at = TIMESTAMP '2025-02-28 22:59:41.25' THEN 'at_mark'
            ELSE 'below_mark' END AS reason,
       s.updated_at
FROM invoices s LEFT JOIN synced_invoices c ON c.id = s.id
WHERE (s.updated_at > TIMESTAMP '2025-02-28 22:59:41.25') IS NOT TRUE
  AND (c.id IS NULL OR (s.invoice_no, s.status, s.total, s.issued_on, s.note, s.updated_at)
       IS DISTINCT FROM (c.invoice_no, c.status, c.total, c.issued_on, c.note, c.updated_at))
