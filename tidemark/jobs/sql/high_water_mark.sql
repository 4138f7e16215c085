-- The size of each table's next batch, and the mark after it.
WITH saved AS (
    SELECT source_table, last_value,
           CASE WHEN incremental_column = cursor_column THEN nullif(last_value, '') END AS text,
           CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                THEN try_cast(text AS TIMESTAMP) END AS time_mark,
           CASE WHEN regexp_full_match(text, '-?\d+') THEN try_cast(text AS BIGINT) END AS id_mark
    FROM (VALUES ('billing', 'public', 'invoices', 'updated_at'),
                 ('billing', 'trade', 'invoice_lines', 'created_at'),
                 ('depot', 'stock', 'products', 'id')
    ) tables(source_alias, source_schema, source_table, cursor_column)
    LEFT JOIN sync_state USING (source_alias, source_schema, source_table)
),
cursors(source_table, moment, id) AS (
    SELECT 'invoices', updated_at, NULL FROM invoices
    UNION ALL SELECT 'invoice_lines', created_at, NULL FROM invoice_lines
    UNION ALL SELECT 'products', NULL, id FROM products
),
batches AS (
    SELECT source_table, count(*) AS size,
           coalesce(replace(strftime(max(moment), '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                    max(id)::VARCHAR) AS greatest_cursor
    FROM cursors JOIN saved USING (source_table)
    WHERE text IS NULL OR moment > time_mark OR id > id_mark
    GROUP BY source_table
)
SELECT source_table, coalesce(size, 0) AS batch_rows,
       coalesce(greatest_cursor, last_value) AS new_mark
FROM saved LEFT JOIN batches USING (source_table)
