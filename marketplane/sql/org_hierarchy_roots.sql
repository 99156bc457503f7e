-- Root of each organisation's parent chain; NULL when the walk runs into a cycle.
WITH RECURSIVE walk(start, cur, depth) AS (
    SELECT uid, uid, 0 FROM orgs
    UNION ALL
    SELECT w.start, o.parent_uid, w.depth + 1
    FROM walk w JOIN orgs o ON o.uid = w.cur
    WHERE o.parent_uid IN (SELECT uid FROM orgs) AND w.depth < (SELECT count(*) FROM orgs)
),
ends AS (
    SELECT w.start, w.cur, w.depth FROM walk w JOIN orgs o ON o.uid = w.cur
    WHERE o.parent_uid IS NULL OR o.parent_uid NOT IN (SELECT uid FROM orgs)
)
SELECT o.uid, e.cur AS root_uid, CAST(e.depth AS INTEGER) AS depth FROM orgs o LEFT JOIN ends e ON e.start = o.uid
