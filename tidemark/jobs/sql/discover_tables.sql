-- The base tables in configured schemas, numbered within their source.
WITH configured AS (
    SELECT source_alias, source_schema, source_table
    FROM catalog_tables JOIN sync_sources USING (source_alias)
    WHERE table_type = 'BASE TABLE' AND list_contains(schema_names, source_schema)
)
SELECT *, row_number() OVER (
    PARTITION BY source_alias ORDER BY source_schema, source_table
) AS table_order
FROM configured
