-- The state of source billing after its schema public has been synced.
WITH saved AS (
    SELECT max(last_value) AS text,
           CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                THEN try_cast(text AS TIMESTAMP) END AS mark
    FROM sync_state
    WHERE (source_alias, source_schema, source_table) = ('billing', 'public', 'invoices')
      AND incremental_column = 'updated_at' AND last_value <> ''
),
configured AS (
    SELECT source_alias, source_schema, source_table
    FROM catalog_tables JOIN sync_sources USING (source_alias)
    WHERE table_type = 'BASE TABLE' AND list_contains(schema_names, source_schema)
      AND source_alias = 'billing' AND source_schema = 'public'
),
attempts AS (
    SELECT *, CASE
        WHEN source_table = 'nation' THEN (SELECT count(*) FROM nation)
        WHEN source_table = 'invoices' AND (SELECT text IS NULL FROM saved)
            THEN (SELECT count(*) FROM invoices)
        WHEN source_table = 'invoices' AND (SELECT mark IS NOT NULL FROM saved)
            THEN (SELECT count(*) FROM invoices WHERE updated_at > (SELECT mark FROM saved))
    END AS loaded
    FROM configured
)
SELECT source_alias, source_schema, source_table, TIMESTAMP '2025-03-02 00:00:00' AS last_run_at,
       if(loaded IS NULL, 'error', 'ok') AS last_status, coalesce(loaded, 0) AS rows_loaded_last,
       coalesce(s.rows_loaded_total, 0) + coalesce(loaded, 0) AS rows_loaded_total
FROM attempts LEFT JOIN sync_state s USING (source_alias, source_schema, source_table)
UNION ALL
SELECT source_alias, source_schema, source_table,
       last_run_at, last_status, rows_loaded_last, rows_loaded_total
FROM sync_state ANTI JOIN attempts USING (source_alias, source_schema, source_table)
WHERE source_alias = 'billing'
