WITH RECURSIVE reaches AS (
    SELECT uid, uid AS top FROM orgs
    UNION SELECT r.uid, parent_uid FROM reaches r JOIN orgs o ON o.uid = top WHERE parent_uid IN (SELECT uid FROM orgs)
), own AS (
    SELECT uid, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS paid
    FROM orgs LEFT JOIN {{company_payments}} p ON company_uid = uid AND p.type = 'Payment' GROUP BY ALL
)
SELECT top AS org_uid, count(*) AS n_orgs, any_value(t.paid) AS own_payments, sum(b.paid)::DECIMAL(38, 2) AS group_payments
FROM reaches JOIN own b USING (uid) JOIN own t ON t.uid = top GROUP BY top
