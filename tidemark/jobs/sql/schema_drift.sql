-- The columns that some same-named tables lack, or hold with different types.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY source_schema, source_table) AS source_count
    FROM catalog_tables WHERE table_type = 'BASE TABLE'
)
SELECT source_schema, source_table, lower(column_name) AS column_name, source_count,
       count(DISTINCT source_alias) AS sources_with_column,
       string_agg(DISTINCT data_type, ',' ORDER BY data_type) AS data_types
FROM members JOIN catalog_columns USING (source_alias, source_schema, source_table)
GROUP BY 1, 2, 3, 4
HAVING sources_with_column < source_count OR count(DISTINCT data_type) > 1
