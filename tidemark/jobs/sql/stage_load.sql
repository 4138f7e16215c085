-- The invoices past the copy's mark, stamped with load time and origin.
SELECT *, TIMESTAMP '2025-03-02 00:00:00' AS _etl_synced_at,
       'billing' AS _etl_source_alias, 'public' AS _etl_source_schema,
       'invoices' AS _etl_source_table
FROM invoices
WHERE updated_at > TIMESTAMP '2025-02-28 22:59:41.25'
