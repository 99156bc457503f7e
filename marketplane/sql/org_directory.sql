-- Organisation dimension with owner person, legacy ids, account type, geo hash and latest flag.
WITH owner AS (
    SELECT org_uid, prs_uid, act_status FROM memberships WHERE is_owner = 1
    QUALIFY row_number() OVER (PARTITION BY org_uid ORDER BY act_status ASC NULLS LAST, created_on DESC NULLS LAST, prs_uid ASC NULLS LAST) = 1
),
base AS (
    SELECT p.uid AS person_id, lower(p.legacy_id) AS username, p.legacy_id AS developer_pii_id, p.legacy_ref AS freelancer_id,
           o.uid AS agora_team_id, lower(o.legacy_id) AS team_username, o.legacy_ref AS team_id,
           o.parent_uid AS agora_parent_team_id, o.top_level_org_uid AS agora_top_level_team_id,
           CASE WHEN o.type = 1 AND o.legacy_type = 2 THEN o.legacy_ref END AS agency_team_id,
           o.created_on AS account_creation_ts, o.updated_on AS account_modified_ts,
           CASE WHEN o.type = 1 AND o.legacy_type = 1 THEN 'Client' WHEN o.type = 1 AND o.legacy_type = 2 THEN 'Agency'
                WHEN o.type = 2 AND o.legacy_type = 2 THEN 'Freelancer' END AS account_type,
           NOT CAST(o.is_active AS BOOLEAN) AS is_account_closed, o.name AS team_name, o.description AS team_description,
           substr(o.city, 1, 255) AS team_city, o.state AS team_state, o.country AS team_country, substr(o.zip, 1, 255) AS team_zip,
           o.timezone_name AS team_timezone, o.website AS team_url,
           CASE ow.act_status WHEN 1 THEN true WHEN 2 THEN false END AS is_owner_active,
           md5(coalesce(o.country, '') || '~!~' || coalesce(o.state, '') || '~!~' || coalesce(o.city, '')) AS org_geo_hash
    FROM orgs o LEFT JOIN owner ow ON ow.org_uid = o.uid LEFT JOIN persons p ON p.uid = ow.prs_uid
    WHERE o.legacy_ref IS DISTINCT FROM 0
),
win AS (
    SELECT agora_team_id FROM base
    QUALIFY row_number() OVER (PARTITION BY person_id, account_type ORDER BY is_owner_active DESC NULLS LAST, account_creation_ts DESC NULLS LAST, agora_team_id DESC) = 1
),
users AS (SELECT lower(legacy_id) AS k, legacy_user_id FROM persons WHERE legacy_id IS NOT NULL)
SELECT b.person_id, b.username, u.legacy_user_id AS user_id, b.developer_pii_id, b.freelancer_id, b.agora_team_id,
       b.team_username, b.team_id, b.agora_parent_team_id, b.agora_top_level_team_id, b.agency_team_id,
       b.account_creation_ts, b.account_modified_ts, b.account_type, b.is_account_closed, b.team_name, b.team_description,
       b.team_city, b.team_state, b.team_country, b.team_zip, b.team_timezone, b.team_url, b.is_owner_active, b.org_geo_hash,
       (b.agora_team_id IN (SELECT agora_team_id FROM win))
         AND row_number() OVER (PARTITION BY b.agora_team_id ORDER BY u.legacy_user_id ASC NULLS LAST) = 1 AS is_latest_org
FROM base b LEFT JOIN users u ON u.k = b.developer_pii_id
