-- First and last sighting of each (user, device).
SELECT lower(username) AS username, device_os, device_browser_type, device_type,
       min(ts) AS first_seen_ts, max(ts) AS last_seen_ts, count(DISTINCT id) AS n_sightings
FROM device_events WHERE username IS NOT NULL
GROUP BY 1, 2, 3, 4
