-- The hours without an attempt between two hours in which a table had one.
SELECT source_alias, source_schema, source_table, covered + INTERVAL 1 HOUR AS gap_start,
       date_diff('hour', covered, lead(covered) OVER (
           PARTITION BY source_alias, source_schema, source_table ORDER BY covered
       )) - 1 AS hours_missed
FROM (
    SELECT DISTINCT source_alias, source_schema, source_table,
           date_trunc('hour', started_at) AS covered
    FROM sync_runs
)
QUALIFY hours_missed > 0
