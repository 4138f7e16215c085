-- Each primary key's columns in declared order.
SELECT source_alias, source_schema, source_table, constraint_name,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS key_columns, count(*) AS key_size
FROM catalog_constraints
JOIN catalog_key_usage USING (source_alias, source_schema, source_table, constraint_name)
WHERE constraint_type = 'PRIMARY KEY'
GROUP BY ALL
