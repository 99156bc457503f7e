-- Person dimension with legacy user id, latest freelancer organisation, default agency and geo hash.
WITH fl AS (
    SELECT person_id, is_owner_active, agora_team_id, is_account_closed, account_creation_ts
    FROM {{org_directory}} od WHERE account_type = 'Freelancer' AND is_latest_org
),
users AS (SELECT lower(legacy_id) AS k, legacy_user_id FROM persons WHERE legacy_id IS NOT NULL),
da AS (
    SELECT m.prs_uid, o.legacy_ref AS default_agency_team_id, o.name AS default_team_name
    FROM memberships m JOIN orgs o ON o.uid = m.org_uid AND o.type = 1 AND o.legacy_type = 2
    WHERE m.act_status = 1 AND m.is_default
    QUALIFY row_number() OVER (PARTITION BY m.prs_uid ORDER BY m.created_on DESC NULLS LAST, m.org_uid DESC) = 1
)
SELECT p.uid AS person_id, lower(p.legacy_id) AS username, p.legacy_ref AS freelancer_id, u.legacy_user_id AS user_id,
       NOT CAST(p.is_active AS BOOLEAN) AS is_account_closed, p.created_on AS account_creation_ts, p.last_updated_on AS account_modified_ts,
       p.first_name, p.last_name, p.email, p.timezone, p.country, p.state, substr(p.city, 1, 255) AS city, substr(p.zip, 1, 255) AS zip,
       md5(coalesce(p.country, '') || '~!~' || coalesce(p.state, '') || '~!~' || coalesce(p.city, '')) AS profile_geo_hash,
       coalesce(fl.is_owner_active, false) AS is_provider, coalesce(fl.is_owner_active, false) AS is_owner_active,
       da.default_agency_team_id, da.default_team_name, fl.agora_team_id AS agora_company_id,
       fl.is_account_closed AS is_company_account_closed, CAST(fl.account_creation_ts AS DATE) AS company_account_creation_date,
       fl.account_creation_ts AS company_account_creation_ts
FROM persons p
LEFT JOIN fl ON fl.person_id = p.uid
LEFT JOIN users u ON u.k = lower(p.legacy_id)
LEFT JOIN da ON da.prs_uid = p.uid
