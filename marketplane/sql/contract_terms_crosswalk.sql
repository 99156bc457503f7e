-- Every terms id of every contract, with version and current flag.
SELECT terms_id, contract_id, CAST(pos AS INTEGER) AS terms_version, pos = n AS is_current
FROM (SELECT id AS contract_id, len(terms_ids) AS n, unnest(terms_ids) AS terms_id, generate_subscripts(terms_ids, 1) AS pos FROM contracts)
WHERE terms_id IS NOT NULL
