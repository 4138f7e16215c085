-- The name of each base table's copy, and how many tables have that name.
SELECT *, count(*) OVER (PARTITION BY target_table) AS sharing_tables
FROM (
    SELECT source_alias, source_schema, source_table,
           regexp_replace(lower(source_alias || '_' || source_schema || '_' || source_table),
                          '[^\pL\pN]', '_', 'g') AS target_table
    FROM catalog_tables WHERE table_type = 'BASE TABLE'
)
