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
SELECT table_catalog, table_schema, table_name, column_name, ordinal_position, type_label,
       character_maximum_length, numeric_precision, numeric_scale,
       CASE
           WHEN type_label = 'VARCHAR' AND character_maximum_length <> 0
               THEN 'VARCHAR(' || character_maximum_length || ')'
           WHEN type_label = 'NUMBER' AND numeric_precision <> 0 AND numeric_scale <> 0
               THEN 'NUMBER(' || numeric_precision || ',' || numeric_scale || ')'
           WHEN type_label = 'NUMBER' AND numeric_precision <> 0
               THEN 'NUMBER(' || numeric_precision || ')'
           ELSE type_label
       END AS declaration
FROM labelled
