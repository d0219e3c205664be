-- Chains are walked from their ends outwards; an order that is never reached leads into a loop.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT id, min(parent_id) AS parent
    FROM (SELECT id, parent_id FROM stg_order_items UNION ALL SELECT id, parent_id FROM order_batches)
    WHERE id IS NOT NULL
    GROUP BY id),
reached AS (
    SELECT id, if(parent IS NULL, 'complete', 'broken') AS outcome, id AS root_id, 0 AS depth
    FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT links.id, outcome, root_id, depth + 1 FROM reached JOIN links ON links.parent = reached.id)
SELECT id, coalesce(outcome, 'loop') AS outcome, root_id, depth FROM links LEFT JOIN reached USING (id)
