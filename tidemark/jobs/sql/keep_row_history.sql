-- One row for each sighting of an invoice that differs from the sighting before it.
WITH sightings AS (
    SELECT id, invoice_no, status, total, issued_on, note, updated_at, channel, extracted_at
    FROM invoice_extracts
    UNION
    SELECT id, invoice_no, status, total, issued_on, note, updated_at, NULL, NULL
    FROM synced_invoices
),
openings AS (
    SELECT *, (invoice_no, status, total, issued_on, note, updated_at, channel) AS content
    FROM sightings
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY id ORDER BY extracted_at NULLS FIRST)
),
versions AS (
    SELECT *, row_number() OVER in_time AS version_no, lead(extracted_at) OVER in_time AS replaced_at,
           replaced_at IS NULL AND id NOT IN (SELECT id FROM invoices) AS is_deleted
    FROM openings
    WINDOW in_time AS (PARTITION BY id ORDER BY extracted_at NULLS FIRST)
)
SELECT id, version_no::INTEGER AS version_no, invoice_no, status, total, issued_on, note, updated_at,
       channel, extracted_at AS valid_from,
       if(is_deleted, TIMESTAMP '2025-03-02 00:00:00', replaced_at) AS valid_to, is_deleted
FROM versions
