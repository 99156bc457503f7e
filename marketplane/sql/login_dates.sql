-- Login dates per case-sensitive username.
SELECT username, min(first_login_ts) AS first_login_ts, max(last_login_ts) AS last_login_ts
FROM {{login_activity}} a
WHERE first_login_ts IS NOT NULL
GROUP BY username
