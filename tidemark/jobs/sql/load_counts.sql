-- What the next run over the invoices reads, inserts, updates and deletes.
WITH batch AS (
    SELECT id FROM invoices WHERE updated_at > TIMESTAMP '2025-02-28 22:59:41.25'
),
counts AS (
    SELECT (SELECT count(*) FROM synced_invoices) AS rows_before,
           (SELECT count(*) FROM batch) AS rows_loaded,
           (SELECT count(*) FROM batch ANTI JOIN synced_invoices USING (id)) AS rows_inserted,
           (SELECT count(*) FROM batch SEMI JOIN synced_invoices USING (id)) AS rows_updated,
           (SELECT count(*) FROM synced_invoices ANTI JOIN invoices USING (id)) AS rows_deleted
)
SELECT *, rows_before + rows_inserted - rows_deleted AS rows_after FROM counts
