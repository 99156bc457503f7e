-- Openings with the counted-contract status and the first row rule each one fails (NULL when kept).
WITH cc AS (
    SELECT opening_uid, max(status) AS assignment_status FROM contracts
    WHERE coalesce(delivery_model, 'N/A') <> 'MICRO_PAYMENTS' AND opening_uid IS NOT NULL GROUP BY 1
)
SELECT o.*, cc.opening_uid AS cc_uid, cc.assignment_status,
       CASE WHEN NOT coalesce(o.status IN ('CANCELLED', 'FILLED', 'REQUESTED'), false) THEN 'status'
            WHEN coalesce(o.site_source, 'N/A') = 'micro_payments' AND coalesce(o.off_the_network, true) THEN 'off_network'
            WHEN coalesce(o.is_hidden, true) AND coalesce(o.site_source, 'N/A') IN ('direct_hire', 'fls-direct-contract') AND cc.opening_uid IS NULL THEN 'hidden_direct'
       END AS drop_reason
FROM openings o LEFT JOIN cc ON cc.opening_uid = o.uid
