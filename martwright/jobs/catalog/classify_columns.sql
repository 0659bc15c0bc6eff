SELECT table_catalog, table_schema, table_name, column_name,
       spelling IN ('VARCHAR', 'CHAR', 'CHARACTER', 'STRING', 'TEXT') AS is_string,
       spelling IN ('INT', 'INTEGER', 'BIGINT', 'SMALLINT', 'TINYINT', 'BYTEINT') AS is_integer,
       is_integer OR spelling IN ('NUMBER', 'NUMERIC', 'DECIMAL') AS is_numeric,
       spelling IN ('FLOAT', 'FLOAT4', 'FLOAT8', 'DOUBLE', 'DOUBLE PRECISION', 'REAL') AS is_float,
       is_numeric OR is_float AS is_number
FROM (SELECT *, coalesce(upper(data_type), 'VARCHAR') AS spelling FROM info_columns)
