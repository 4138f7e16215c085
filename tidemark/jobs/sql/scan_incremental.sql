-- The invoice lines past the saved mark; all of them if no mark applies.
WITH saved AS (
    SELECT max(last_value) AS text,
           CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                THEN try_cast(text AS TIMESTAMP) END AS mark
    FROM sync_state
    WHERE (source_alias, source_schema, source_table) = ('billing', 'trade', 'invoice_lines')
      AND incremental_column = 'created_at' AND last_value <> ''
)
SELECT * FROM invoice_lines
WHERE (SELECT text IS NULL FROM saved) OR created_at > (SELECT mark FROM saved)
