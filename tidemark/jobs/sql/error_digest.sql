-- The first lines of error messages with their numbers masked, and where they occur.
SELECT regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1), '[0-9]+', '#', 'g')
           AS pattern,
       count(*) AS failures,
       count(DISTINCT (source_alias, source_schema, source_table)) AS table_count,
       count(DISTINCT source_alias) AS source_count,
       min(started_at) AS first_seen_at, max(started_at) AS last_seen_at
FROM sync_runs
WHERE status = 'error'
GROUP BY pattern
