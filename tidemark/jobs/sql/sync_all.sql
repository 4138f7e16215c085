-- Two runs over unchanged sources, given that the catalog's keys and cursors hold in the data.
WITH configured AS (
    SELECT source_alias, source_schema, source_table
    FROM catalog_tables JOIN sync_sources USING (source_alias)
    WHERE table_type = 'BASE TABLE' AND list_contains(schema_names, source_schema)
      AND lower(source_schema || '.' || source_table) <> 'public.audit_trail'
),
cursors AS (
    SELECT source_alias, source_schema, source_table,
           column_name AS cursor_column, data_type AS cursor_type,
           list_position(['updated_at', 'modified_at', 'fecha_modificacion', 'created_at', 'id'],
                         lower(column_name)) AS preference
    FROM catalog_columns
    WHERE preference > 0
    QUALIFY row_number() OVER (PARTITION BY source_alias, source_schema, source_table
                               ORDER BY preference, ordinal_position DESC, column_name DESC) = 1
),
key_parts AS (
    SELECT *, EXISTS (
        SELECT 1 FROM catalog_columns c
        WHERE c.source_alias = u.source_alias AND c.source_schema = u.source_schema
          AND c.source_table = u.source_table AND lower(c.column_name) = lower(u.column_name)
          AND c.is_nullable = 'NO'
    ) AS required
    FROM catalog_key_usage u
    JOIN catalog_constraints USING (source_alias, source_schema, source_table, constraint_name)
),
safe_keys AS (
    SELECT source_alias, source_schema, source_table, constraint_type,
           list(column_name ORDER BY ordinal_position) AS names
    FROM key_parts
    GROUP BY source_alias, source_schema, source_table, constraint_name, constraint_type
    HAVING constraint_type = 'PRIMARY KEY' OR constraint_type = 'UNIQUE' AND bool_and(required)
),
chosen_keys AS (
    SELECT * FROM safe_keys
    QUALIFY row_number() OVER (PARTITION BY source_alias, source_schema, source_table
                               ORDER BY constraint_type, len(names), names) = 1
),
exported(source_table, size, cursor_values) AS (
    SELECT 'invoices', count(*), count(updated_at) FROM invoices
    UNION ALL SELECT 'invoice_lines', count(*), count(created_at) FROM invoice_lines
    UNION ALL SELECT 'nation', count(*), 0 FROM nation
    UNION ALL SELECT 'products', count(*), count(id) FROM products
    UNION ALL SELECT 'lineitem', count(*), 0 FROM lineitem
),
loads AS (
    SELECT source_alias, source_table, size,
           cursor_column IS NOT NULL AND names IS NOT NULL AND cursor_values > 0 AS resumes
    FROM configured
    LEFT JOIN cursors USING (source_alias, source_schema, source_table)
    LEFT JOIN chosen_keys USING (source_alias, source_schema, source_table)
    LEFT JOIN exported USING (source_table)
),
runs AS (
    SELECT unnest(['run_1', 'run_2']) AS run_id, source_alias
    FROM (VALUES ('billing'), ('depot'), ('attic')) active(source_alias)
),
summaries AS (
    SELECT run_id, source_alias, count(source_table) AS table_count, count(size) AS ok_count,
           table_count - ok_count AS error_count,
           coalesce(sum(size) FILTER (run_id = 'run_1' OR NOT resumes), 0)::BIGINT AS rows_loaded
    FROM runs LEFT JOIN loads USING (source_alias)
    GROUP BY run_id, source_alias
)
SELECT *, (max(error_count) OVER (PARTITION BY run_id) > 0)::INT AS exit_code FROM summaries
