SELECT event_id, event_time,
       event_time + INTERVAL 1 HOUR AS plus_hour,
       event_time - INTERVAL 90 MINUTE AS minus_90_minutes,
       event_time + INTERVAL 7 DAY AS plus_7_days,
       event_time + INTERVAL 1 MONTH AS plus_month,
       event_time - INTERVAL 1 MONTH AS minus_month
FROM raw_events
