WITH names AS (
    SELECT legacy_user_id, lower(legacy_id) AS username FROM persons WHERE legacy_user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY legacy_user_id ORDER BY uid) = 1
)
SELECT story_id, created_ts AS login_ts, n.username, ts AS device_ts, device_os, device_browser_type, device_type, realipaddress_loc_countrycode AS countrycode
FROM login_events
LEFT JOIN names n ON legacy_user_id = CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN try_cast(user_id AS BIGINT) END
LEFT JOIN device_events d ON lower(d.username) = n.username AND ts <= created_ts
WHERE success
QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY ts DESC NULLS LAST, id DESC NULLS LAST, device_os DESC NULLS LAST,
    device_browser_type DESC NULLS LAST, device_type DESC NULLS LAST, countrycode DESC NULLS LAST) = 1
