-- How long before the report time each table last succeeded.
SELECT source_alias, source_schema, source_table, max(started_at) AS last_attempt_at,
       max(started_at) FILTER (status = 'ok') AS last_ok_at,
       date_sub('minute', last_ok_at, TIMESTAMP '2025-03-02 00:00:00') AS minutes_behind,
       coalesce(minutes_behind >= 120, true) AS is_stale
FROM sync_runs
WHERE started_at <= TIMESTAMP '2025-03-02 00:00:00'
GROUP BY source_alias, source_schema, source_table
