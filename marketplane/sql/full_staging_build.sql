-- Row counts of every staging table and the mart, as one build writes them.
SELECT 'stage_orgs_copy' AS table_name, count(*) AS n_rows FROM orgs
UNION ALL SELECT 'stage_hourly_limit_terms', count(*) FROM contracts
UNION ALL SELECT 'device_id_events', count(*) FROM device_events WHERE event_id = 2
UNION ALL SELECT 'login_activity', count(*) FROM {{login_activity}} x
UNION ALL SELECT 'login_dates', count(*) FROM {{login_dates}} x
UNION ALL SELECT 'org_directory', count(*) FROM {{org_directory}} x
UNION ALL SELECT 'person_directory', count(*) FROM {{person_directory}} x
UNION ALL SELECT 'contract_service_fees', count(*) FROM {{contract_service_fees}} x
UNION ALL SELECT 'job_openings', count(*) FROM {{job_openings}} x
UNION ALL SELECT 'offer_fact', count(*) FROM {{offer_fact}} x
UNION ALL SELECT 'client_quality_stage', count(*) FROM {{client_quality_stage}} x
