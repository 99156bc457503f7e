-- Sessions of successful stories per user id, split by gaps over 30 minutes.
WITH r AS (
    SELECT user_id, created_ts,
           CASE WHEN lag(created_ts) OVER w IS NULL OR created_ts - lag(created_ts) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM login_events
    WHERE success AND user_id IS NOT NULL AND created_ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY created_ts)
),
n AS (
    SELECT user_id, created_ts,
           sum(starts) OVER (PARTITION BY user_id ORDER BY created_ts, starts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM r
)
SELECT user_id, min(created_ts) AS session_start, max(created_ts) AS session_end, count(*) AS n_events
FROM n GROUP BY user_id, sid
