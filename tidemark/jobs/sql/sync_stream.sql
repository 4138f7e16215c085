-- Each surviving invoice's greatest version; the copy's own row counts as the earliest extract.
WITH versions AS (
    SELECT *, extracted_at AS _etl_synced_at FROM invoice_extracts
    UNION ALL
    SELECT id, invoice_no, status, total, issued_on, note, updated_at, NULL, NULL, _etl_synced_at
    FROM synced_invoices
),
winners AS (
    SELECT * FROM versions SEMI JOIN invoices USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST
    ) = 1
)
SELECT s.id, s.invoice_no, s.status, s.total, s.issued_on, s.note, s.updated_at, c.fax_ref,
       s.channel, s._etl_synced_at
FROM winners s LEFT JOIN synced_invoices c USING (id)
