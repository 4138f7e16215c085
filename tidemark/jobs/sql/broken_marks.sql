-- The marks of incremental tables that are missing, malformed or in the future.
SELECT source_alias, source_schema, source_table, incremental_column, last_value, CASE
    WHEN coalesce(last_value, '') = '' THEN 'missing'
    WHEN lower(incremental_column) = 'id'
        THEN CASE WHEN NOT regexp_full_match(last_value, '-?\d+') THEN 'malformed' END
    WHEN NOT regexp_full_match(last_value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        OR try_cast(last_value AS TIMESTAMP) IS NULL THEN 'malformed'
    WHEN try_cast(last_value AS TIMESTAMP) > last_run_at THEN 'future'
END AS problem
FROM sync_state
WHERE mode = 'incremental' AND incremental_column IS NOT NULL AND problem IS NOT NULL
