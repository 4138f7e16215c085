-- Each base table's load mode, with and without the fallback to full refresh.
WITH base AS (
    SELECT source_alias, source_schema, source_table
    FROM catalog_tables WHERE table_type = 'BASE TABLE'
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
)
SELECT source_alias, source_schema, source_table,
       cursor_column IS NOT NULL AS has_cursor, names IS NOT NULL AS has_key,
       if(has_cursor AND has_key, 'incremental', 'full_refresh') AS mode,
       if(has_cursor, mode, 'error') AS mode_without_fallback
FROM base
LEFT JOIN cursors USING (source_alias, source_schema, source_table)
LEFT JOIN chosen_keys USING (source_alias, source_schema, source_table)
