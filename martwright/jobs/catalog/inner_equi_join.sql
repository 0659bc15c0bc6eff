SELECT table_id, table_catalog, table_schema, table_name, column_name,
       if(upper(data_type) IN ('DATETIME', 'TIMESTAMP'), 'TIMESTAMP_NTZ', upper(data_type))
           AS type_label
FROM info_columns JOIN info_tables USING (table_catalog, table_schema, table_name)
WHERE table_type = 'BASE TABLE'
  AND (upper(data_type) IN ('DATE', 'DATETIME') OR upper(data_type) LIKE 'TIMESTAMP%')
