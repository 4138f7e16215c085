-- The smallest of the tables that each table can reach over foreign keys, and their number.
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
both_ways(source_alias, here, there) AS (
    SELECT source_alias, [source_schema, source_table], [ref_schema, ref_table] FROM links
    UNION
    SELECT source_alias, [ref_schema, ref_table], [source_schema, source_table] FROM links
),
reached AS (
    SELECT *, [source_schema, source_table] AS member FROM base
    UNION
    SELECT r.source_alias, r.source_schema, r.source_table, there
    FROM reached r JOIN both_ways l ON l.source_alias = r.source_alias AND here = member
)
SELECT source_alias, source_schema, source_table,
       min(member)[1] AS group_schema, min(member)[2] AS group_table, count(*) AS group_size
FROM reached
GROUP BY ALL
