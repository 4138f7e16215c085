-- Each invoice's newest extracted version, and the number of extracts that held it.
SELECT *, count(DISTINCT extracted_at) OVER (PARTITION BY id) AS extract_count
FROM invoice_extracts
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC
) = 1
