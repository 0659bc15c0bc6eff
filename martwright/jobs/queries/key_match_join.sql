WITH counted AS (
    SELECT batch_no, event_id, user_id, coalesce(stored_rows, 0) AS target_rows,
           greatest(count(event_id) OVER (PARTITION BY batch_no, event_id), 1) AS batch_rows
    FROM event_batches
    LEFT JOIN (SELECT event_id, count(*) AS stored_rows FROM stored_events GROUP BY event_id)
        USING (event_id)
)
SELECT *,
       CASE WHEN target_rows = 0 THEN 'insert' WHEN batch_rows = 1 THEN 'update' ELSE 'conflict' END
           AS merge_action
FROM counted
