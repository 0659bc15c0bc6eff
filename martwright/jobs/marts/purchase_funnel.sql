WITH viewed AS (
    SELECT user_id, min(event_time) AS viewed_at FROM raw_events
    WHERE event_type = 'view_item' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
), carted AS (
    SELECT user_id, min(event_time) AS carted_at FROM raw_events JOIN viewed USING (user_id)
    WHERE event_type = 'add_to_cart' AND event_time > viewed_at
    GROUP BY user_id
), checked_out AS (
    SELECT user_id, min(event_time) AS checkout_at FROM raw_events JOIN carted USING (user_id)
    WHERE event_type = 'begin_checkout' AND event_time > carted_at
    GROUP BY user_id
), purchased AS (
    SELECT user_id, min(event_time) AS purchased_at FROM raw_events JOIN checked_out USING (user_id)
    WHERE event_type = 'purchase' AND event_time > checkout_at
    GROUP BY user_id
)
SELECT *, list_count([viewed_at, carted_at, checkout_at, purchased_at])::INTEGER AS steps_reached
FROM viewed
LEFT JOIN carted USING (user_id)
LEFT JOIN checked_out USING (user_id)
LEFT JOIN purchased USING (user_id)
