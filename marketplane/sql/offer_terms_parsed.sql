-- Job type and amounts from each offer's JSON terms.
WITH t AS (
    SELECT instance_id, offer_terms AS j,
           coalesce(json_valid(offer_terms), false) AND trim(offer_terms) <> '' AS ok
    FROM offers
)
SELECT instance_id AS offer_id,
       CASE WHEN NOT ok THEN NULL
            WHEN json_exists(j, '$.milestoneTerms') THEN 'Fixed'
            WHEN json_exists(j, '$.hourlyTerms') OR json_exists(j, '$.stipendTerms') THEN 'Hourly' END AS job_type_name,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.hourlyTerms.rate.amount') AS DECIMAL(38, 2)) END AS hourly_rate,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.milestoneTerms.budget.amount') AS DECIMAL(38, 2)) END AS bid_amount,
       CAST(coalesce(CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.stipendTerms.amount.amount') AS DECIMAL(38, 2)) END, 0) AS DECIMAL(38, 2)) AS weekly_payment_amount
FROM t
