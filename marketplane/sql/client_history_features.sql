WITH happened AS (
    SELECT company_uid, created_ts AS moment, 'post' AS kind, 0 AS amount FROM openings
    UNION ALL SELECT company_uid, c.created_ts, 'contract', 0 FROM contracts c JOIN openings o ON o.uid = opening_uid
    UNION ALL SELECT company_uid, date_created, type, amount FROM {{company_payments}}
)
SELECT uid AS opening_uid, o.company_uid, created_ts AS post_ts, count(*) FILTER (kind = 'post') AS n_prior_posts,
       max(moment) FILTER (kind = 'post') AS previous_post_ts, count(*) FILTER (kind = 'contract') AS n_prior_contracts,
       coalesce(sum(h.amount) FILTER (kind = 'Payment'), 0)::DECIMAL(38, 2) AS prior_payments,
       coalesce(sum(h.amount) FILTER (kind = 'Refund'), 0)::DECIMAL(38, 2) AS prior_refunds
FROM openings o LEFT JOIN happened h ON h.company_uid = o.company_uid AND moment < created_ts
GROUP BY ALL
