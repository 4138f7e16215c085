-- The columns and types of the copies of base tables that have no state yet.
WITH base AS (
    SELECT source_alias, source_schema, source_table
    FROM catalog_tables WHERE table_type = 'BASE TABLE'
),
unsynced AS (
    SELECT * FROM base ANTI JOIN sync_state USING (source_alias, source_schema, source_table)
),
audit AS (
    SELECT *, unnest(['_etl_synced_at', '_etl_source_alias', '_etl_source_schema',
                      '_etl_source_table']) AS column_name,
           unnest(['TIMESTAMP', 'TEXT', 'TEXT', 'TEXT']) AS target_type
    FROM unsynced
),
own AS (
    SELECT source_alias, source_schema, source_table, lower(c.column_name) AS column_name, CASE
        WHEN data_type IN ('boolean', 'integer', 'bigint', 'real', 'double precision', 'date',
                           'bytea') THEN upper(data_type)
        WHEN data_type = 'smallint' THEN 'INTEGER'
        WHEN data_type IN ('timestamp with time zone', 'timestamp without time zone')
            THEN 'TIMESTAMP'
        WHEN data_type = 'numeric'
            THEN 'NUMERIC(' || coalesce(numeric_precision || ',' || numeric_scale, '38,18') || ')'
        ELSE 'TEXT'
    END AS target_type
    FROM catalog_columns c JOIN unsynced USING (source_alias, source_schema, source_table)
    QUALIFY row_number() OVER (
        PARTITION BY source_alias, source_schema, source_table, lower(c.column_name)
        ORDER BY ordinal_position DESC, c.column_name DESC
    ) = 1
)
SELECT * FROM own ANTI JOIN audit USING (source_alias, source_schema, source_table, column_name)
UNION ALL
SELECT * FROM audit
