-- Effective service fee per contract and override reason, by rule precedence.
WITH cw AS (SELECT terms_id, contract_id FROM {{contract_terms_crosswalk}} x),
fee_rows AS (
    SELECT cw.contract_id, l.service_fee_pct, l.date_created
    FROM ledger l
    JOIN cw ON cw.terms_id = CASE WHEN regexp_full_match(trim(l.related_assignment), '[+-]?[0-9]+') THEN TRY_CAST(trim(l.related_assignment) AS BIGINT) END
    WHERE l.type = 'APAdjustment' AND l.accounting_subtype = 'Service Fee' AND l.service_fee_pct IS NOT NULL
),
latest AS (
    SELECT contract_id, service_fee_pct FROM fee_rows
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY date_created DESC NULLS LAST, service_fee_pct DESC) = 1
),
cards(reason_code, rate_percent) AS (
    VALUES ('ENTERPRISE_TIER', 8.0), ('NONPROFIT', 5.0), ('PROMO_LAUNCH', 0.0), ('LEGACY_RATE', 12.5), ('PARTNER_REFERRAL', 7.5)
),
rows AS (
    SELECT c.id, c.delivery_model, o.group_uid, r.reason
    FROM contracts c
    JOIN openings o ON o.uid = c.opening_uid
    LEFT JOIN LATERAL (SELECT unnest(c.fee_override_reasons) AS reason) r ON true
)
SELECT rows.id AS contract_id,
       CAST(coalesce(latest.service_fee_pct, cards.rate_percent,
                     CASE WHEN rows.group_uid IN ('770282580668416101', '770282584862720202', '770282580668423303') THEN 15 END,
                     CASE WHEN rows.delivery_model ILIKE 'DIRECT_CONTRACT%' THEN 5 END,
                     CASE WHEN rows.delivery_model ILIKE 'REMOTE_HIRE' THEN 0 END,
                     10) AS DECIMAL(9, 4)) AS service_fee_percent
FROM rows
LEFT JOIN latest ON latest.contract_id = rows.id
LEFT JOIN cards ON cards.reason_code = rows.reason
