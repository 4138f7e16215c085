-- Each table's columns in order, and the NOT NULL ones among them.
SELECT source_alias, source_schema, source_table, count(*) AS column_count,
       string_agg(column_name || ':' || data_type, ',' ORDER BY ordinal_position, column_name)
           AS column_list,
       coalesce(string_agg(column_name, ',' ORDER BY ordinal_position, column_name)
                FILTER (is_nullable = 'NO'), '') AS not_null_columns
FROM catalog_columns
GROUP BY ALL
