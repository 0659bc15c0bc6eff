SELECT event_id, platform, event_time::DATE AS event_date,
       (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM raw_events
