-- All invoices in the copy's columns; the column that the source has dropped is null.
SELECT id, invoice_no, status, total, issued_on, note, updated_at, NULL::VARCHAR AS fax_ref,
       TIMESTAMP '2025-03-02 00:00:00' AS _etl_synced_at,
       'billing' AS _etl_source_alias, 'public' AS _etl_source_schema,
       'invoices' AS _etl_source_table,
       channel
FROM invoices
