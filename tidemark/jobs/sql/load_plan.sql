-- Target, key, cursor, mode and starting mark of every table in the next run.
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
planned AS (
    SELECT source_alias, source_schema, source_table,
           regexp_replace(lower(source_alias || '_' || source_schema || '_' || source_table),
                          '[^\pL\pN]', '_', 'g') AS target_table,
           lower(array_to_string(names, ',')) AS key_columns,
           CASE WHEN names IS NOT NULL THEN cursor_column END AS cursor_column
    FROM configured
    LEFT JOIN cursors USING (source_alias, source_schema, source_table)
    LEFT JOIN chosen_keys USING (source_alias, source_schema, source_table)
)
SELECT source_alias, source_schema, source_table, p.target_table,
       count(*) OVER (PARTITION BY p.target_table) > 1 AS target_clash, key_columns, cursor_column,
       if(cursor_column IS NULL, 'full_refresh', 'incremental') AS mode,
       CASE WHEN incremental_column = cursor_column THEN nullif(last_value, '') END AS resume_from
FROM planned p LEFT JOIN sync_state USING (source_alias, source_schema, source_table)
