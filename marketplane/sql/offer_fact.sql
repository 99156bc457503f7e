-- Offer fact: one row per offer with parsed terms, response time, visibility, subtype and post attributes.
SELECT o.instance_id AS offer_id, o.previous_instance_id AS previous_offer_id, o.next_instance_id AS new_offer_id,
       CASE WHEN o.source_type = 'JOB_APPLICATION' THEN o.source_id END AS agora_bid_id,
       o.job_posting_uid AS agora_post_id, cw.contract_id, o.title AS offer_title,
       pt.job_type_name, pt.hourly_rate, pt.bid_amount, pt.weekly_payment_amount,
       CAST(o.contract_start AS DATE) AS proposed_start_date,
       o.client_org_id, o.client_person_id, o.client_team_id, o.vendor_person_id, o.vendor_team_id, o.vendor_type,
       CAST(o.creation_timestamp AS DATE) AS offer_date, o.creation_timestamp AS offer_ts,
       r.offer_response_ts, CAST(r.offer_response_ts AS DATE) AS offer_response_date,
       lower(o.state) AS offer_status_name, o.termination_reason_id AS offer_reason_id,
       'wms_offers.offers' AS src_table_name, o.creation_timestamp AS src_create_ts, o.modification_timestamp AS src_modified_ts,
       CASE WHEN o.delivery_model = 'CATALOG_PROJECT' THEN 'CatalogProject'
            WHEN o.delivery_model = 'TALENT_SCOUT' THEN 'TalentScout'
            WHEN o.traits LIKE '%PAYROLL%' THEN 'Payroll' ELSE 'N/A' END AS offer_job_subtype,
       CASE WHEN o.source_type = 'CONTRACT_PROPOSAL' THEN o.source_id END AS contract_proposal_uid,
       false AS is_byo, o.delivery_model ILIKE 'manage_and_pay' AS is_manage_and_pay, false AS is_sri_enabled,
       0 AS sri_rate_increase_percent, 0 AS sri_cadence_months,
       coalesce(r.is_visible_offer, false) AS is_visible_offer,
       p.created_by_uid AS src_post_created_person_id, p.organization_uid, p.company_uid,
       coalesce(p.direct_hire, false) AS is_direct_hire, o.delivery_model, o.source_type,
       CASE WHEN cw.contract_id IS NOT NULL THEN o.contract_id END AS contract_terms_id
FROM offers o
LEFT JOIN {{contract_terms_crosswalk}} cw ON cw.terms_id = o.contract_id
LEFT JOIN {{offer_response_summary}} r ON r.offer_id = o.instance_id
LEFT JOIN openings p ON p.uid = o.job_posting_uid
LEFT JOIN {{offer_terms_parsed}} pt ON pt.offer_id = o.instance_id
