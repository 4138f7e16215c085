-- The catalog entries that are not on the exclusion list.
SELECT * FROM catalog_tables
WHERE lower(source_schema || '.' || source_table)
      NOT IN ('public.audit_trail', 'staging.import_buffer', 'trade.ledger')
