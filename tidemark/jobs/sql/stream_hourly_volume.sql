-- Attempts, outcomes and loaded rows per source and clock hour.
SELECT source_alias, date_trunc('hour', started_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status = 'ok') AS ok_count,
       count(*) FILTER (status = 'error') AS error_count,
       coalesce(sum(rows_loaded) FILTER (status = 'ok'), 0)::BIGINT AS rows_loaded
FROM sync_runs
GROUP BY ALL
