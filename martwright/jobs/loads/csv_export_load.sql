WITH matched AS (
    SELECT line_id,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') AS is_well_formed,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM export_lines
    WHERE line_text NOT IN ('', 'event_id,event_type,user_id,event_time,event_properties,platform')
), unquoted AS (
    SELECT *, [nullif(if(w LIKE '"%', replace(w[2:-2], '""', '"'), w), '') FOR w IN written] AS f
    FROM matched
), typed AS (
    SELECT *,
           if(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS BIGINT), NULL) AS id_value,
           if(regexp_full_match(f[3], '[+-]?\d+'), try_cast(f[3] AS BIGINT), NULL) AS user_value,
           if(regexp_full_match(f[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                  AND f[4] >= '0001',
              try_cast(f[4] AS TIMESTAMP), NULL) AS time_value,
           CASE
               WHEN NOT is_well_formed THEN 'bad_format'
               WHEN f[1] IS NOT NULL AND id_value IS NULL
                   OR f[3] IS NOT NULL AND user_value IS NULL
                   OR f[4] IS NOT NULL AND time_value IS NULL THEN 'bad_value'
               ELSE 'loaded'
           END AS status
    FROM unquoted
)
SELECT line_id, status, id_value AS event_id, f[2] AS event_type, user_value AS user_id,
       time_value AS event_time, f[5] AS event_properties, f[6] AS platform
FROM typed
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, status FROM typed WHERE status <> 'loaded'
