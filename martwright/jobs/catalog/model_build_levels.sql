WITH RECURSIVE edges AS (
    SELECT DISTINCT model_id, parent_id FROM model_refs WHERE model_id <> parent_id
), ancestors AS (
    SELECT model_id, parent_id FROM edges
    UNION
    SELECT e.model_id, a.parent_id FROM ancestors a JOIN edges e ON e.parent_id = a.model_id
), blocked AS (
    SELECT DISTINCT model_id AS relation_id FROM ancestors
    WHERE parent_id IN (SELECT model_id FROM ancestors WHERE model_id = parent_id)
), walks AS (
    SELECT relation_id, 0 AS hops
    FROM (SELECT unnest([model_id, parent_id]) AS relation_id FROM model_refs)
    WHERE relation_id NOT IN (SELECT model_id FROM edges)
    UNION
    SELECT model_id, hops + 1 FROM walks JOIN edges ON parent_id = relation_id
    WHERE model_id NOT IN (SELECT relation_id FROM blocked)
)
SELECT relation_id, max(hops) AS build_level FROM walks GROUP BY relation_id
UNION ALL
SELECT relation_id, NULL FROM blocked
