SELECT catalog_name, schema_name, (
           SELECT count(*) FROM info_tables
           WHERE table_catalog = catalog_name AND table_schema = schema_name
       ) AS relations
FROM (SELECT DISTINCT catalog_name, schema_name FROM info_schemata)
