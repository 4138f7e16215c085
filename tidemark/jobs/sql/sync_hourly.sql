-- The copy after one run per extract: a row loads if it is past everything extracted earlier.
WITH runs AS (
    SELECT extracted_at, greatest(TIMESTAMP '2025-02-28 22:59:41.25', (
        SELECT max(updated_at) FROM invoice_extracts e WHERE e.extracted_at < r.extracted_at
    )) AS mark
    FROM (SELECT DISTINCT extracted_at FROM invoice_extracts) r
),
loaded AS (
    SELECT * FROM invoice_extracts JOIN runs USING (extracted_at)
    WHERE updated_at > mark
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
),
merged AS (
    SELECT s.id, s.invoice_no, s.status, s.total, s.issued_on, s.note, s.updated_at, c.fax_ref,
           s.channel, s.extracted_at AS _etl_synced_at
    FROM loaded s LEFT JOIN synced_invoices c USING (id)
    UNION ALL
    SELECT id, invoice_no, status, total, issued_on, note, updated_at, fax_ref, NULL, _etl_synced_at
    FROM synced_invoices ANTI JOIN loaded USING (id)
)
SELECT * FROM merged SEMI JOIN invoices USING (id)
