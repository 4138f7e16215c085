-- Each base table's primary key, or else its best NOT NULL unique key.
WITH base AS (
    SELECT source_alias, source_schema, source_table
    FROM catalog_tables WHERE table_type = 'BASE TABLE'
),
key_parts AS (
    SELECT *, EXISTS (
        SELECT 1 FROM catalog_columns c
        WHERE c.source_alias = u.source_alias AND c.source_schema = u.source_schema
          AND c.source_table = u.source_table AND lower(c.column_name) = lower(u.column_name)
          AND c.is_nullable = 'NO'
    ) AS required
    FROM catalog_key_usage u
    JOIN catalog_constraints USING (source_alias, source_schema, source_table, constraint_name)
),
safe_keys AS (
    SELECT source_alias, source_schema, source_table, constraint_type,
           list(column_name ORDER BY ordinal_position) AS names
    FROM key_parts
    GROUP BY source_alias, source_schema, source_table, constraint_name, constraint_type
    HAVING constraint_type = 'PRIMARY KEY' OR constraint_type = 'UNIQUE' AND bool_and(required)
),
chosen_keys AS (
    SELECT * FROM safe_keys
    QUALIFY row_number() OVER (PARTITION BY source_alias, source_schema, source_table
                               ORDER BY constraint_type, len(names), names) = 1
)
SELECT source_alias, source_schema, source_table, lower(array_to_string(names, ',')) AS key_columns,
       CASE constraint_type WHEN 'PRIMARY KEY' THEN 'primary' WHEN 'UNIQUE' THEN 'unique'
            ELSE 'none' END AS key_kind
FROM base LEFT JOIN chosen_keys USING (source_alias, source_schema, source_table)
