-- The hundred user ids with most successful stories.
SELECT user_id, n_logins, CAST(row_number() OVER (ORDER BY n_logins DESC, user_id) AS INTEGER) AS rank
FROM (SELECT user_id, count(*) AS n_logins FROM login_events WHERE success AND user_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 100
