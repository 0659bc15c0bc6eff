WITH listed AS (
    SELECT table_catalog, table_schema, table_name, upper(column_name) AS column_upper,
           coalesce(upper(data_type), 'VARCHAR') AS spelling
    FROM info_columns
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_catalog, table_schema, table_name, upper(column_name)
        ORDER BY ordinal_position, column_name
    )
), staged AS (
    SELECT * REPLACE (left(table_name, length(table_name) - length('__tmp')) AS table_name)
    FROM listed
    WHERE ends_with(table_name, '__tmp')
)
SELECT table_catalog, table_schema, table_name, column_upper,
       t.spelling AS target_type, s.spelling AS staged_type,
       CASE
           WHEN s.spelling IS NULL THEN 'missing'
           WHEN t.spelling IS NULL THEN 'extra'
           ELSE 'retyped'
       END AS drift
FROM (FROM listed SEMI JOIN staged USING (table_catalog, table_schema, table_name)) t
FULL JOIN (FROM staged SEMI JOIN listed USING (table_catalog, table_schema, table_name)) s
    USING (table_catalog, table_schema, table_name, column_upper)
WHERE t.spelling IS DISTINCT FROM s.spelling
