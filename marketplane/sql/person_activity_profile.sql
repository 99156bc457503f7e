-- Per person: login span and devices seen for the lower-cased username.
WITH act AS (
    SELECT user_id, min(first_login_ts) AS f, max(last_login_ts) AS l FROM {{login_activity}} a GROUP BY 1
),
dev AS (SELECT username AS u, count(*) AS n, max(last_seen_ts) AS m FROM {{new_device_sightings}} d GROUP BY 1)
SELECT p.uid AS person_id, lower(p.legacy_id) AS username, act.f AS first_login_ts, act.l AS last_login_ts,
       coalesce(dev.n, 0) AS n_devices, dev.m AS last_device_ts
FROM persons p
LEFT JOIN act ON act.user_id = p.legacy_user_id
LEFT JOIN dev ON dev.u = lower(p.legacy_id)
