-- The runs of a source that took more than 55 minutes.
SELECT run_id, source_alias, min(started_at) AS first_started_at,
       max(finished_at) AS last_finished_at, count(*) AS attempts,
       first(source_schema ORDER BY finished_at - started_at DESC, id) AS slowest_schema,
       first(source_table ORDER BY finished_at - started_at DESC, id) AS slowest_table
FROM sync_runs
WHERE finished_at >= started_at
GROUP BY run_id, source_alias
HAVING last_finished_at > first_started_at + INTERVAL 55 MINUTE
