-- The saved state with the attempts that started after it applied in order.
WITH applied AS (
    SELECT r.*
    FROM sync_runs r LEFT JOIN sync_state s USING (source_alias, source_schema, source_table)
    WHERE s.last_run_at IS NULL OR r.started_at > s.last_run_at
),
newest AS (
    SELECT *, last_value(new_last_value IGNORE NULLS) OVER history AS mark,
           sum(coalesce(rows_loaded, 0)) OVER history AS total
    FROM applied
    WINDOW history AS (PARTITION BY source_alias, source_schema, source_table
                       ORDER BY started_at, id)
    QUALIFY lead(id) OVER history IS NULL
)
SELECT source_alias, source_schema, source_table, n.target_table, n.mode, n.incremental_column,
       coalesce(mark, s.last_value) AS last_value, coalesce(finished_at, started_at) AS last_run_at,
       status AS last_status, left(error_message, 2000) AS last_error,
       rows_loaded AS rows_loaded_last,
       (coalesce(s.rows_loaded_total, 0) + total)::BIGINT AS rows_loaded_total
FROM newest n LEFT JOIN sync_state s USING (source_alias, source_schema, source_table)
UNION ALL
SELECT * EXCLUDE (id)
FROM sync_state ANTI JOIN newest USING (source_alias, source_schema, source_table)
