-- The longest chain of parents above each table, unless a cycle lies at or above it.
WITH RECURSIVE base AS (
    SELECT source_alias, source_schema, source_table
    FROM catalog_tables WHERE table_type = 'BASE TABLE'
),
links AS (
    SELECT DISTINCT source_alias, source_schema, source_table, ref_schema, ref_table
    FROM catalog_constraints c SEMI JOIN base USING (source_alias, source_schema, source_table)
    WHERE constraint_type = 'FOREIGN KEY'
      AND (source_schema <> ref_schema OR source_table <> ref_table)
      AND EXISTS (SELECT 1 FROM base p WHERE p.source_alias = c.source_alias
                  AND p.source_schema = c.ref_schema AND p.source_table = c.ref_table)
),
ancestors AS (
    SELECT * FROM links
    UNION
    SELECT a.source_alias, a.source_schema, a.source_table, l.ref_schema, l.ref_table
    FROM ancestors a JOIN links l ON l.source_alias = a.source_alias
     AND l.source_schema = a.ref_schema AND l.source_table = a.ref_table
),
blocked AS (
    SELECT * FROM ancestors SEMI JOIN (
        SELECT * FROM ancestors WHERE source_schema = ref_schema AND source_table = ref_table
    ) on_cycle USING (source_alias, ref_schema, ref_table)
),
acyclic AS (
    SELECT * FROM links ANTI JOIN blocked USING (source_alias, source_schema, source_table)
),
depths AS (
    SELECT *, 0 AS depth
    FROM base ANTI JOIN links USING (source_alias, source_schema, source_table)
    UNION
    SELECT l.source_alias, l.source_schema, l.source_table, depth + 1
    FROM depths d JOIN acyclic l ON l.source_alias = d.source_alias
     AND l.ref_schema = d.source_schema AND l.ref_table = d.source_table
)
SELECT source_alias, source_schema, source_table, coalesce(parents, 0) AS parent_count, wave
FROM base
LEFT JOIN (
    SELECT source_alias, source_schema, source_table, count(*) AS parents FROM links GROUP BY ALL
) USING (source_alias, source_schema, source_table)
LEFT JOIN (
    SELECT source_alias, source_schema, source_table, max(depth) AS wave FROM depths GROUP BY ALL
) USING (source_alias, source_schema, source_table)
