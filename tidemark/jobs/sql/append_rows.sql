-- The copy's amounts followed by those of every extracted row.
SELECT id, status, total, updated_at, fax_ref FROM synced_invoices
UNION ALL
SELECT id, status, total, updated_at, NULL FROM invoice_extracts
