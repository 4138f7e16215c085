-- The ways in which each incremental table's cursor column can lose changes.
WITH cursors AS (
    SELECT source_alias, source_schema, source_table, incremental_column AS column_name
    FROM sync_state SEMI JOIN catalog_columns USING (source_alias, source_schema, source_table)
    WHERE mode = 'incremental' AND incremental_column IS NOT NULL
),
risks AS (
    SELECT source_alias, source_schema, source_table, unnest([
        CASE WHEN lower(column_name) IN ('id', 'created_at') THEN 'misses_updates' END,
        CASE WHEN is_nullable <> 'NO' THEN 'nullable' END,
        CASE WHEN is_nullable IS NULL THEN 'column_missing' END
    ]) AS risk, column_name AS incremental_column
    FROM cursors
    LEFT JOIN catalog_columns USING (source_alias, source_schema, source_table, column_name)
)
SELECT * FROM risks WHERE risk IS NOT NULL
