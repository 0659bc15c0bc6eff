-- A row is deleted by the first later batch that delivers its id.
WITH delivered AS (
    SELECT DISTINCT batch_no, event_id FROM event_batches
), deletions AS (
    SELECT (SELECT min(batch_no) FROM delivered d WHERE d.event_id = t.event_id) AS batch_no
    FROM stored_events t
    UNION ALL
    SELECT (
        SELECT min(batch_no) FROM delivered d
        WHERE d.event_id = t.event_id AND d.batch_no > t.batch_no
    )
    FROM event_batches t
)
SELECT 'create' AS operation, NULL::INTEGER AS batch_no, count(*) AS rows_affected
FROM stored_events
UNION ALL
SELECT 'delete', batch_no, (SELECT count(*) FROM deletions d WHERE d.batch_no = b.batch_no)
FROM (SELECT DISTINCT batch_no FROM event_batches) b
UNION ALL
SELECT 'insert', batch_no, count(*) FROM event_batches GROUP BY batch_no
