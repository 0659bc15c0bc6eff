WITH RECURSIVE edges AS (
    SELECT DISTINCT model_id, parent_id FROM model_refs WHERE model_id <> parent_id
), ancestors AS (
    SELECT model_id, parent_id FROM edges
    UNION
    SELECT e.model_id, a.parent_id FROM ancestors a JOIN edges e ON e.parent_id = a.model_id
), on_circle AS (
    SELECT model_id FROM ancestors WHERE model_id = parent_id
)
SELECT model_id, parent_id
FROM edges
WHERE parent_id IN (SELECT model_id FROM ancestors WHERE parent_id IN (FROM on_circle))
  AND model_id IN (SELECT parent_id FROM ancestors WHERE model_id IN (FROM on_circle))
