SELECT table_catalog AS "database", table_schema AS "schema", table_name AS "name",
       CASE table_type WHEN 'BASE TABLE' THEN 'table' ELSE lower(table_type) END AS "type"
FROM info_tables
WHERE upper(table_schema) = 'STAGING'
