-- Each configured source's outcomes in each run, by every table's last attempt.
WITH outcomes AS (
    SELECT * FROM sync_runs
    QUALIFY row_number() OVER (PARTITION BY run_id, source_alias, source_schema, source_table
                               ORDER BY started_at DESC, id DESC) = 1
),
expected AS (
    SELECT run_id, unnest((SELECT list(source_alias) FROM sync_sources)) AS source_alias
    FROM (SELECT DISTINCT run_id FROM sync_runs)
),
summaries AS (
    SELECT run_id, source_alias, count(id) AS table_count,
           count(id) FILTER (status = 'ok') AS ok_count, table_count - ok_count AS error_count,
           coalesce(sum(rows_loaded) FILTER (status = 'ok'), 0)::BIGINT AS rows_loaded
    FROM expected LEFT JOIN outcomes USING (run_id, source_alias)
    GROUP BY run_id, source_alias
)
SELECT *, max(error_count) OVER (PARTITION BY run_id) > 0 AS run_failed FROM summaries
