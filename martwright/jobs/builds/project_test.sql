WITH repeated AS (
    SELECT count(*) AS n FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING n > 1
), outcomes AS (
    SELECT 'unique' AS check_name, count(*) AS failures, coalesce(sum(n), 0)::BIGINT AS failing_rows
    FROM repeated
    UNION ALL
    SELECT 'not_null', count(*), count(*) FROM raw_events WHERE event_id IS NULL
)
SELECT 'events_incremental' AS model, 'event_id' AS column_name, check_name, failures, failing_rows,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM outcomes
