-- The lines whose cursor is further behind that of an earlier id than each lookback. Without a
-- lookback, a tie is too late as well.
WITH delays AS (
    SELECT created_at,
           max(created_at) OVER (ORDER BY id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS mark
    FROM invoice_lines WHERE created_at IS NOT NULL
),
counts AS (
    SELECT lookback_minutes, (
        SELECT count(*) FROM delays
        WHERE coalesce(created_at < mark - to_minutes(lookback_minutes), created_at <= mark)
    ) AS rows_at_risk
    FROM (VALUES (NULL), (0), (1), (10), (60), (360), (1440)) lookbacks(lookback_minutes)
)
SELECT *, rows_at_risk / (SELECT nullif(count(*), 0) FROM delays) AS share FROM counts
