WITH entries AS (SELECT DISTINCT * FROM ledger),
holders AS (SELECT terms, min(id) AS id FROM (SELECT id, unnest(terms_ids) AS terms FROM contracts) GROUP BY ALL),
companies_of_terms AS (
    SELECT terms, company_uid FROM holders JOIN contracts USING (id) JOIN openings ON openings.uid = opening_uid
), monthly AS (
    SELECT company_uid, date_trunc('month', date_created)::DATE AS month, count(*) AS n_entries,
           coalesce(sum(amount) FILTER (type = 'Payment'), 0) AS payments, coalesce(sum(amount) FILTER (type = 'Refund'), 0) AS refunds,
           coalesce(sum(amount) FILTER (type = 'APAdjustment' AND accounting_subtype = 'Service Fee'), 0) AS service_fees,
           sum(amount) AS total_amount
    FROM entries LEFT JOIN companies_of_terms
      ON terms = CASE WHEN regexp_full_match(trim(related_assignment), '[+-]?[0-9]+') THEN try_cast(trim(related_assignment) AS BIGINT) END
    GROUP BY ALL
)
SELECT *, sum(total_amount) OVER (PARTITION BY company_uid ORDER BY month NULLS LAST ROWS UNBOUNDED PRECEDING) AS running_total FROM monthly
