-- Enriched job posts without ghost posts.
SELECT k.uid, k.status, k.type, k.contractor_tier, k.engagement_type, k.amount, k.max_amount, k.is_premium, k.is_hidden,
       k.off_the_network, k.site_source, k.group_uid, k.created_by_uid, k.organization_uid, k.company_uid, k.title,
       k.description, k.created_ts, k.locations, k.english_proficiency, k.onsite_type, k.direct_hire,
       k.ai_description_opt_in, k.featured_price, k.featured_ts,
       k.assignment_status,
       CAST(nullif(k.amount, '') AS DECIMAL(38, 2)) AS derived_amount,
       CAST(nullif(k.max_amount, '') AS DECIMAL(38, 2)) AS derived_max_amount,
       upper(substr(k.status, 1, 1)) || lower(substr(k.status, 2)) AS derived_status,
       CASE k.type WHEN 'FIXED_PRICE' THEN 'Fixed' WHEN 'HOURLY' THEN 'Hourly' END AS derived_type,
       CASE k.contractor_tier WHEN 'ENTRY_LEVEL' THEN 1 WHEN 'INTERMEDIATE' THEN 2 WHEN 'EXPERT' THEN 3 END AS derived_contractor_tier,
       CASE k.engagement_type WHEN 'FULL_TIME' THEN 1 WHEN 'PART_TIME' THEN 2 WHEN 'AS_NEEDED' THEN 4 ELSE 0 END AS derived_engagement_type,
       CASE k.english_proficiency WHEN 'BASIC' THEN 1 WHEN 'CONVERSATIONAL' THEN 2 WHEN 'FLUENT' THEN 3 WHEN 'NATIVE' THEN 4 ELSE 0 END AS derived_english_proficiency,
       k.onsite_type AS pref_onsite_type,
       l.latitude AS job_location_latitude, l.longitude AS job_location_longitude, l.metro_code AS job_postal_metro_code,
       coalesce(lower(k.ai_description_opt_in) = 'yes', false) AS is_ai_generated_post,
       CASE WHEN k.is_premium THEN k.featured_price END AS featured_job_price,
       CASE WHEN k.is_premium THEN k.featured_ts END AS job_featured_ts,
       coalesce(k.direct_hire, false) AS is_direct_hire
FROM {{opening_rules}} k
LEFT JOIN {{opening_locations}} l ON l.uid = k.uid
WHERE k.drop_reason IS NULL
