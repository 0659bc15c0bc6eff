SELECT batch_no, count(*) AS row_count, count(event_id) AS keyed_rows, true AS staged_at_once
FROM event_batches
GROUP BY batch_no
