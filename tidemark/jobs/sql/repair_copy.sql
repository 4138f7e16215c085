-- The source's rows; only those that the copy had wrong get a new load time.
SELECT s.id, s.invoice_no, s.status, s.total, s.issued_on, s.note, s.updated_at, c.fax_ref,
       if(c.id IS NULL OR (s.invoice_no, s.status, s.total, s.issued_on, s.note, s.updated_at)
          IS DISTINCT FROM (c.invoice_no, c.status, c.total, c.issued_on, c.note, c.updated_at),
          TIMESTAMP '2025-03-02 00:00:00', c._etl_synced_at) AS _etl_synced_at
FROM invoices s LEFT JOIN synced_invoices c ON c.id = s.id
