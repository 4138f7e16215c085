-- Each source's failures, split wherever more than ten minutes pass without one.
WITH failures AS (
    SELECT source_alias, started_at,
           started_at > lag(started_at) OVER (PARTITION BY source_alias ORDER BY started_at)
                        + INTERVAL 10 MINUTE AS opens
    FROM sync_runs WHERE status = 'error'
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_alias ORDER BY started_at)
        AS incident
    FROM failures
)
SELECT source_alias, min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
       count(*) AS failures
FROM numbered
GROUP BY source_alias, incident
