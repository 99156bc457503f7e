-- Violation counts per data-quality rule over the raw tables.
SELECT 'orgs' AS table_name, 'not_null' AS rule, 'uid' AS column_name, count(*) FILTER (WHERE uid IS NULL) AS violations FROM orgs
UNION ALL SELECT 'persons', 'not_null', 'uid', count(*) FILTER (WHERE uid IS NULL) FROM persons
UNION ALL SELECT 'openings', 'not_null', 'uid', count(*) FILTER (WHERE uid IS NULL) FROM openings
UNION ALL SELECT 'openings', 'accepted_values', 'status',
    count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('CANCELLED', 'FILLED', 'REQUESTED', 'OPEN', 'DRAFT', 'EXPIRED')) FROM openings
UNION ALL SELECT 'contracts', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM contracts
UNION ALL SELECT 'contracts', 'foreign_key', 'opening_uid',
    count(*) FILTER (WHERE opening_uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM openings o WHERE o.uid = contracts.opening_uid)) FROM contracts
UNION ALL SELECT 'offers', 'not_null', 'instance_id', count(*) FILTER (WHERE instance_id IS NULL) FROM offers
UNION ALL SELECT 'offers', 'foreign_key', 'job_posting_uid',
    count(*) FILTER (WHERE job_posting_uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM openings o WHERE o.uid = offers.job_posting_uid)) FROM offers
UNION ALL SELECT 'ledger', 'unique', 'entry_id',
    coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM ledger WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING count(*) > 1)), 0) 
UNION ALL SELECT 'device_events', 'unique', 'id',
    coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM device_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0)
UNION ALL SELECT 'memberships', 'foreign_key', 'org_uid',
    count(*) FILTER (WHERE org_uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orgs o WHERE o.uid = memberships.org_uid)) FROM memberships
UNION ALL SELECT 'quality_scores', 'range', 'pred_label',
    count(*) FILTER (WHERE pred_label IS NOT NULL AND pred_label NOT BETWEEN 1 AND 7) FROM quality_scores
