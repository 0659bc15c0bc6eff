WITH relations AS (
    SELECT table_id, table_catalog, table_schema, table_name FROM info_tables
)
SELECT 1 AS search_no, * FROM relations WHERE upper(table_name) = 'EVENTS'
UNION ALL
SELECT 2, * FROM relations WHERE upper(table_schema) = 'MARTS' AND upper(table_name) = 'EVENTS'
UNION ALL
SELECT 3, * FROM relations WHERE upper(table_catalog) = 'EVENTS'
UNION ALL
SELECT 4, * FROM relations
WHERE upper(table_catalog) = 'COMMON' AND upper(table_schema) = 'RAW'
  AND upper(table_name) = 'CALENDAR'
