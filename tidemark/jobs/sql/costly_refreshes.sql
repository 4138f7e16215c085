-- Each source's ten tables with the most rows loaded by full refreshes.
WITH successes AS (
    SELECT *, sum(coalesce(rows_loaded, 0)) OVER (PARTITION BY source_alias) AS source_rows
    FROM sync_runs WHERE status = 'ok'
),
refreshed AS (
    SELECT source_alias, source_schema, source_table, source_rows, count(*) AS refreshes,
           sum(coalesce(rows_loaded, 0))::BIGINT AS rows_loaded
    FROM successes WHERE mode = 'full_refresh'
    GROUP BY ALL
)
SELECT source_alias, source_schema, source_table,
       (row_number() OVER (PARTITION BY source_alias
                           ORDER BY rows_loaded DESC, source_schema, source_table))::INT
           AS cost_rank,
       refreshes, rows_loaded, rows_loaded::DOUBLE / nullif(source_rows, 0) AS share
FROM refreshed
QUALIFY cost_rank <= 10
