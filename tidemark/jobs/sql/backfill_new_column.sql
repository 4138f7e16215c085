-- The copy as it is, with each invoice's channel from the source.
SELECT c.id, c.invoice_no, c.status, c.total, c.issued_on, c.note, c.updated_at, c.fax_ref,
       s.channel, c._etl_synced_at
FROM synced_invoices c LEFT JOIN invoices s ON s.id = c.id
