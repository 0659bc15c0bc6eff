WITH after_1 AS (
    SELECT event_id, event_time FROM raw_events WHERE arrived_at < TIMESTAMP '2024-04-01'
), batch_3 AS (
    SELECT event_id, event_time FROM raw_events, (SELECT max(event_time) AS mark FROM after_1)
    WHERE mark IS NULL OR event_time > mark
), after_3 AS (
    SELECT * FROM after_1 ANTI JOIN batch_3 USING (event_id) UNION ALL SELECT * FROM batch_3
), batch_4 AS (
    SELECT event_id, event_time FROM raw_events, (SELECT max(event_time) AS mark FROM after_3)
    WHERE mark IS NULL OR event_time > mark
), after_4 AS (
    SELECT * FROM after_3 ANTI JOIN batch_4 USING (event_id) UNION ALL SELECT * FROM batch_4
), states AS (
    SELECT 1 AS after_run, * FROM after_1
    UNION ALL SELECT 2, * FROM after_1
    UNION ALL SELECT 3, * FROM after_3
    UNION ALL SELECT 4, * FROM after_4
)
SELECT after_run, event_time::DATE AS event_date,
       count(*) AS row_count, count(DISTINCT event_id) AS distinct_ids
FROM states
GROUP BY after_run, event_date
