SELECT user_id::VARCHAR AS user_id, event_id::DECIMAL(38, 0) AS event_id,
       loaded_at::DATE AS loaded_at, event_time, event_type
FROM event_batches
