WITH RECURSIVE edges AS (
    SELECT DISTINCT model_id, parent_id FROM model_refs WHERE model_id <> parent_id
), reached (model_id, source_id, hops) USING KEY (model_id, source_id) AS (
    SELECT model_id, parent_id, 1 FROM edges WHERE parent_id NOT IN (SELECT model_id FROM edges)
    UNION ALL
    SELECT DISTINCT e.model_id, r.source_id, r.hops + 1
    FROM reached r
    JOIN edges e ON e.parent_id = r.model_id
    ANTI JOIN recurring.reached seen ON seen.model_id = e.model_id AND seen.source_id = r.source_id
)
SELECT model_id, source_id, hops FROM reached
