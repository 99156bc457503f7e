-- Per client company: posts, offers on them, accepted offers and contracts.
WITH posts AS (SELECT DISTINCT uid, company_uid FROM openings WHERE company_uid IS NOT NULL),
n_posts AS (SELECT company_uid, count(*) AS n_posts FROM openings WHERE company_uid IS NOT NULL GROUP BY 1),
oc AS (SELECT job_posting_uid AS p, count(*) AS n, count(*) FILTER (WHERE state = 'ACCEPTED') AS a FROM offers GROUP BY 1),
cc AS (SELECT opening_uid AS q, count(*) AS n FROM contracts GROUP BY 1),
sums AS (
    SELECT posts.company_uid, coalesce(sum(oc.n), 0) AS n_offers, coalesce(sum(oc.a), 0) AS n_accepted, coalesce(sum(cc.n), 0) AS n_contracts
    FROM posts LEFT JOIN oc ON oc.p = posts.uid LEFT JOIN cc ON cc.q = posts.uid GROUP BY 1
)
SELECT n_posts.company_uid, n_posts.n_posts, CAST(sums.n_offers AS BIGINT) AS n_offers,
       CAST(sums.n_accepted AS BIGINT) AS n_accepted, CAST(sums.n_contracts AS BIGINT) AS n_contracts
FROM n_posts JOIN sums ON sums.company_uid = n_posts.company_uid
