-- The copy of the invoices after a sync from the saved mark. A broken mark changes no row.
WITH saved AS (
    SELECT max(last_value) AS text,
           CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                THEN try_cast(text AS TIMESTAMP) END AS mark
    FROM sync_state
    WHERE (source_alias, source_schema, source_table) = ('billing', 'public', 'invoices')
      AND incremental_column = 'updated_at' AND last_value <> ''
),
batch AS (
    SELECT * FROM invoices
    WHERE (SELECT text IS NULL FROM saved) OR updated_at > (SELECT mark FROM saved)
)
SELECT s.id, s.invoice_no, s.status, s.total, s.issued_on, s.note, s.updated_at, c.fax_ref,
       TIMESTAMP '2025-03-02 00:00:00' AS _etl_synced_at,
       'billing' AS _etl_source_alias, 'public' AS _etl_source_schema,
       'invoices' AS _etl_source_table,
       s.channel
FROM batch s LEFT JOIN synced_invoices c USING (id)
UNION ALL
SELECT *, NULL FROM synced_invoices ANTI JOIN batch USING (id)
WHERE id IN (SELECT id FROM invoices) OR (SELECT text IS NOT NULL AND mark IS NULL FROM saved)
