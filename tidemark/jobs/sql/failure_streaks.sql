-- Consecutive errors of a table: those with the same number of successes before them.
WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'ok') OVER (
        PARTITION BY source_alias, source_schema, source_table ORDER BY started_at, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS streak
    FROM sync_runs WHERE status IN ('ok', 'error')
)
SELECT first(id ORDER BY started_at, id) AS first_id, source_alias, source_schema, source_table,
       count(*) FILTER (status = 'error') AS failures, min(started_at) AS first_failed_at,
       max(started_at) FILTER (status = 'error') AS last_failed_at,
       max(started_at) FILTER (status = 'ok') AS recovered_at
FROM numbered
GROUP BY source_alias, source_schema, source_table, streak
HAVING failures > 0
