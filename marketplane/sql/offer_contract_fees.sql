-- Each offer with the fee rows of the contract its terms belong to.
WITH ft AS (
    SELECT cw.terms_id, f.contract_id, f.service_fee_percent
    FROM {{contract_terms_crosswalk}} cw JOIN {{contract_service_fees}} f ON f.contract_id = cw.contract_id
)
SELECT o.instance_id AS offer_id, ft.contract_id, ft.service_fee_percent
FROM offers o LEFT JOIN ft ON ft.terms_id = o.contract_id
