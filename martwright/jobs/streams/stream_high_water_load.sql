-- The stream has two batches: what had arrived by the middle of April, and the rest.
WITH first_batch AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, arrived_at
    FROM raw_events
    WHERE arrived_at < TIMESTAMP '2024-04-16'
), second_batch AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, arrived_at
    FROM raw_events, (SELECT max(event_time) AS mark FROM first_batch)
    WHERE arrived_at >= TIMESTAMP '2024-04-16' AND (mark IS NULL OR event_time > mark)
), latest AS (
    SELECT * FROM second_batch
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY arrived_at DESC, event_time DESC NULLS LAST, user_id DESC NULLS LAST,
                 event_type DESC NULLS LAST, event_properties DESC NULLS LAST
    )
)
SELECT * FROM first_batch ANTI JOIN second_batch USING (event_id)
UNION ALL
SELECT latest.* FROM first_batch JOIN latest USING (event_id)
UNION ALL
SELECT * FROM second_batch ANTI JOIN first_batch USING (event_id)
