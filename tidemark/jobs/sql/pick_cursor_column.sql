-- Each base table's best cursor column.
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
)
SELECT * EXCLUDE (preference)
FROM base LEFT JOIN cursors USING (source_alias, source_schema, source_table)
