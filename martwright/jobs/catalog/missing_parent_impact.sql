WITH RECURSIVE reached (model_id, missing_id, hops) USING KEY (model_id, missing_id) AS (
    SELECT DISTINCT model_id, parent_id, 1 FROM model_refs
    WHERE parent_id NOT IN (SELECT table_id FROM info_tables)
    UNION ALL
    SELECT DISTINCT e.model_id, r.missing_id, r.hops + 1
    FROM reached r
    JOIN model_refs e ON e.parent_id = r.model_id
    ANTI JOIN recurring.reached seen
        ON seen.model_id = e.model_id AND seen.missing_id = r.missing_id
)
SELECT table_id, table_catalog, table_schema, table_name, hops, missing_id
FROM info_tables JOIN reached ON model_id = table_id
QUALIFY 1 = row_number() OVER (PARTITION BY table_id ORDER BY hops, missing_id)
