-- The rows of the copy whose id the source still has.
SELECT * FROM synced_invoices SEMI JOIN invoices USING (id)
