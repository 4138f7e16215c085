-- The ids on which the invoices and their copy disagree, and in which columns.
SELECT coalesce(s.id, c.id) AS id,
       CASE WHEN c.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'changed' END
           AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(',',
           if(s.invoice_no IS DISTINCT FROM c.invoice_no, 'invoice_no', NULL),
           if(s.status IS DISTINCT FROM c.status, 'status', NULL),
           if(s.total IS DISTINCT FROM c.total, 'total', NULL),
           if(s.issued_on IS DISTINCT FROM c.issued_on, 'issued_on', NULL),
           if(s.note IS DISTINCT FROM c.note, 'note', NULL),
           if(s.updated_at IS DISTINCT FROM c.updated_at, 'updated_at', NULL)
       ) END AS changed_columns
FROM invoices s FULL JOIN synced_invoices c ON c.id = s.id
WHERE changed_columns IS DISTINCT FROM ''
