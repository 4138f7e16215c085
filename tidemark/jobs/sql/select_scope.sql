-- The tables that each of four run requests selects.
WITH configured AS (
    SELECT source_alias, source_schema, source_table
    FROM catalog_tables JOIN sync_sources USING (source_alias)
    WHERE table_type = 'BASE TABLE' AND list_contains(schema_names, source_schema)
)
SELECT 1 AS request, * FROM configured WHERE source_alias = 'hub'
UNION ALL SELECT 2, * FROM configured WHERE source_alias = 'hub' AND source_schema = 'public'
UNION ALL SELECT 3, * FROM configured WHERE source_schema = 'trade'
UNION ALL SELECT 4, * FROM configured WHERE source_schema = 'Public'
