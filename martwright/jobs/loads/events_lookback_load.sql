WITH ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY arrived_at DESC, event_time DESC NULLS LAST, user_id DESC NULLS LAST,
                 event_type DESC NULLS LAST, event_properties DESC NULLS LAST
    ) AS place
    FROM raw_events
    WHERE event_id IS NOT NULL
), after_1 AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, 1 AS load_run
    FROM ranked
    WHERE arrived_at < TIMESTAMP '2024-04-01'
    QUALIFY place = min(place) OVER (PARTITION BY event_id)
), winners_2 AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, 2 AS load_run
    FROM ranked, (SELECT max(event_time) - INTERVAL 72 HOUR AS since FROM after_1)
    WHERE arrived_at < TIMESTAMP '2024-04-16' AND (since IS NULL OR event_time >= since)
    QUALIFY place = min(place) OVER (PARTITION BY event_id)
), after_2 AS (
    SELECT * FROM after_1 ANTI JOIN winners_2 USING (event_id)
    UNION ALL
    SELECT * FROM winners_2
), winners_3 AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, 3 AS load_run
    FROM ranked, (SELECT max(event_time) - INTERVAL 72 HOUR AS since FROM after_2)
    WHERE (since IS NULL OR event_time >= since)
    QUALIFY place = min(place) OVER (PARTITION BY event_id)
), after_3 AS (
    SELECT * FROM after_2 ANTI JOIN winners_3 USING (event_id)
    UNION ALL
    SELECT * FROM winners_3
)
SELECT * FROM after_3
