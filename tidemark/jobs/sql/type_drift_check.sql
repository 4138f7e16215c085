-- Which pack sizes can be read as a 32-bit integer.
SELECT id, raw_value, number AS pack_size, raw_value IS NULL OR number IS NOT NULL AS fits
FROM (
    SELECT id, pack_size AS raw_value,
           CASE WHEN regexp_full_match(pack_size, ' *[+-]?[0-9]+ *')
                THEN try_cast(pack_size AS INTEGER) END AS number
    FROM products
)
