SELECT company_uid, e.type, e.amount, date_created
FROM (SELECT DISTINCT * FROM ledger) e
JOIN (SELECT terms, min(id) AS id FROM (SELECT id, unnest(terms_ids) AS terms FROM contracts) GROUP BY ALL)
  ON terms = CASE WHEN regexp_full_match(trim(related_assignment), '[+-]?[0-9]+') THEN try_cast(trim(related_assignment) AS BIGINT) END
JOIN contracts USING (id) JOIN openings ON openings.uid = opening_uid
WHERE e.type IN ('Payment', 'Refund') AND company_uid IS NOT NULL
