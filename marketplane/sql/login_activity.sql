-- First and last successful login per (legacy user id, username).
WITH s AS (
    SELECT CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS uid,
           CASE WHEN regexp_full_match(template_id, '[+-]?[0-9]+') THEN TRY_CAST(template_id AS BIGINT) END AS tpl,
           created_ts
    FROM login_events
    WHERE success AND (request_id IS NOT NULL OR request_id1 IS NOT NULL)
)
SELECT s.uid AS user_id, p.legacy_id AS username, min(s.created_ts) AS first_login_ts,
       max(CASE WHEN s.tpl = 2 THEN s.created_ts END) AS last_login_ts, bool_or(s.tpl = 130) AS is_not_fls
FROM s JOIN persons p ON p.legacy_user_id = s.uid
WHERE s.tpl IN (2, 130) AND s.uid IS NOT NULL
GROUP BY 1, 2
