-- Every invoice line, stamped with its load time and origin.
SELECT *, TIMESTAMP '2025-03-02 00:00:00' AS _etl_synced_at,
       'billing' AS _etl_source_alias, 'trade' AS _etl_source_schema,
       'invoice_lines' AS _etl_source_table
FROM invoice_lines
