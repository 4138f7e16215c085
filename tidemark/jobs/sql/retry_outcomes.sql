-- How each source's loads began and ended.
SELECT source_alias, count(*) AS loads,
       count(*) FILTER (NOT successes[1]) AS failed_first,
       count(*) FILTER (NOT successes[1] AND len(successes) > 1) AS retried,
       count(*) FILTER (NOT successes[1] AND successes[-1]) AS recovered,
       count(*) FILTER (successes[1] AND len(successes) > 1) AS repeated_after_ok
FROM (
    SELECT source_alias, list(coalesce(status = 'ok', false) ORDER BY started_at, id) AS successes
    FROM sync_runs
    GROUP BY run_id, source_alias, source_schema, source_table
)
GROUP BY source_alias
