-- The whole table after each batch in turn. A refused batch is treated as empty.
WITH RECURSIVE batches AS (
    SELECT dense_rank() OVER (ORDER BY batch_no) AS step,
           count(*) OVER (PARTITION BY batch_no, event_id) AS rows_of_key,
           event_id, event_type, user_id, event_time, event_properties, loaded_at
    FROM event_batches
), states AS (
    -- The marker row carries the recursion on while the table is empty.
    SELECT 0::BIGINT AS step, * FROM (
        SELECT false AS is_marker,
               event_id, event_type, user_id, event_time, event_properties, loaded_at
        FROM stored_events
        UNION ALL BY NAME
        SELECT true AS is_marker
    )
    UNION ALL (
        WITH earlier AS (
            SELECT * REPLACE (step + 1 AS step) FROM states
            WHERE step < (SELECT max(step) FROM batches)
        ), offered AS (
            SELECT * FROM batches WHERE step = (SELECT max(step) FROM earlier)
        ), accepted AS (
            SELECT * FROM offered WHERE NOT EXISTS (
                SELECT 1 FROM offered b JOIN earlier t USING (event_id)
                WHERE b.rows_of_key > 1
            )
        )
        SELECT t.* FROM earlier t ANTI JOIN accepted b USING (event_id)
        UNION ALL
        SELECT b.step, false,
               b.event_id, b.event_type, b.user_id, b.event_time, b.event_properties, b.loaded_at
        FROM accepted b LEFT JOIN earlier t USING (event_id)
    )
)
SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
FROM states
WHERE NOT is_marker AND step = (SELECT max(step) FROM states)
