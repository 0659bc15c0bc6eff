WITH labelled AS (
    SELECT *, CASE
        WHEN data_type IS NULL OR upper(data_type) IN ('STRING', 'TEXT') THEN 'VARCHAR'
        WHEN upper(data_type) IN (
            'INTEGER', 'INT', 'BIGINT', 'SMALLINT', 'TINYINT', 'BYTEINT', 'NUMERIC', 'DECIMAL'
        ) THEN 'NUMBER'
        WHEN upper(data_type) IN ('FLOAT4', 'FLOAT8', 'DOUBLE', 'DOUBLE PRECISION', 'REAL')
            THEN 'FLOAT'
        WHEN upper(data_type) IN ('DATETIME', 'TIMESTAMP') THEN 'TIMESTAMP_NTZ'
        ELSE upper(data_type)
    END AS type_label
    FROM info_columns
)
SELECT table_catalog AS table_database, table_schema, table_name,
       CASE t.table_type WHEN 'BASE TABLE' THEN 'table' ELSE lower(t.table_type) END AS table_type,
       column_name, ordinal_position AS column_index, type_label AS column_type
FROM labelled JOIN info_tables t USING (table_catalog, table_schema, table_name)
WHERE upper(table_schema) IN ('STAGING', 'MARTS')
