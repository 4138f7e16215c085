-- Lower-cased column names, and whether they collide within their table.
SELECT source_alias, source_schema, source_table, column_name, lower(column_name) AS target_column,
       count(*) OVER (
           PARTITION BY source_alias, source_schema, source_table, lower(column_name)
       ) > 1 AS clashes
FROM catalog_columns
