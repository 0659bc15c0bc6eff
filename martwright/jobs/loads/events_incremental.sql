WITH after_1 AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, 1 AS load_run
    FROM raw_events
    WHERE arrived_at < TIMESTAMP '2024-04-01'
), offered_2 AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, 2 AS load_run
    FROM raw_events, (SELECT max(event_time) AS mark FROM after_1)
    WHERE arrived_at < TIMESTAMP '2024-04-16' AND (mark IS NULL OR event_time > mark)
), accepted_2 AS (
    SELECT * FROM offered_2 WHERE NOT EXISTS (
        SELECT 1 FROM offered_2 SEMI JOIN after_1 USING (event_id)
        GROUP BY event_id HAVING count(*) > 1
    )
), after_2 AS (
    SELECT * FROM after_1 ANTI JOIN accepted_2 USING (event_id)
    UNION ALL
    SELECT b.* FROM accepted_2 b LEFT JOIN after_1 t ON t.event_id = b.event_id
), offered_3 AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, 3 AS load_run
    FROM raw_events, (SELECT max(event_time) AS mark FROM after_2)
    WHERE (mark IS NULL OR event_time > mark)
), accepted_3 AS (
    SELECT * FROM offered_3 WHERE NOT EXISTS (
        SELECT 1 FROM offered_3 SEMI JOIN after_2 USING (event_id)
        GROUP BY event_id HAVING count(*) > 1
    )
), after_3 AS (
    SELECT * FROM after_2 ANTI JOIN accepted_3 USING (event_id)
    UNION ALL
    SELECT b.* FROM accepted_3 b LEFT JOIN after_2 t ON t.event_id = b.event_id
)
SELECT * FROM after_3
