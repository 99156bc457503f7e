-- First offer of each offer's revision chain; NULL when the walk runs into a cycle.
WITH RECURSIVE walk(start, cur, depth) AS (
    SELECT instance_id, instance_id, 0 FROM offers
    UNION ALL
    SELECT w.start, o.previous_instance_id, w.depth + 1
    FROM walk w JOIN offers o ON o.instance_id = w.cur
    WHERE o.previous_instance_id IN (SELECT instance_id FROM offers) AND w.depth < (SELECT count(*) FROM offers)
),
ends AS (
    SELECT w.start, w.cur, w.depth FROM walk w JOIN offers o ON o.instance_id = w.cur
    WHERE o.previous_instance_id IS NULL OR o.previous_instance_id NOT IN (SELECT instance_id FROM offers)
)
SELECT o.instance_id AS offer_id, e.cur AS head_offer_id, CAST(e.depth AS INTEGER) AS chain_position
FROM offers o LEFT JOIN ends e ON e.start = o.instance_id
