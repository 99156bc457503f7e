WITH history AS (
WITH states AS (
    SELECT offer_instance_id AS offer_id, event_ts, max(state) AS state
    FROM offer_events WHERE state IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT * FROM states
    QUALIFY lag(state) OVER (PARTITION BY offer_id ORDER BY event_ts) IS DISTINCT FROM state
)
SELECT offer_id, state, event_ts AS valid_from, lead(event_ts) OVER w AS valid_to, lead(event_ts) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY offer_id ORDER BY event_ts)
), days AS (
    SELECT CAST(unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM history
)
SELECT day, state, count(*) AS n_offers
FROM days JOIN history ON valid_from < day + 1 AND (valid_to IS NULL OR valid_to >= day + 1)
GROUP BY ALL
