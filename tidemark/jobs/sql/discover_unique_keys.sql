-- Each table's UNIQUE constraints, in the order of their names.
SELECT source_alias, source_schema, source_table,
       string_agg(names, ';' ORDER BY constraint_name) AS unique_keys, count(*) AS key_count
FROM (
    SELECT source_alias, source_schema, source_table, constraint_name,
           string_agg(column_name, ',' ORDER BY ordinal_position) AS names
    FROM catalog_constraints
    JOIN catalog_key_usage USING (source_alias, source_schema, source_table, constraint_name)
    WHERE constraint_type = 'UNIQUE'
    GROUP BY ALL
)
GROUP BY ALL
