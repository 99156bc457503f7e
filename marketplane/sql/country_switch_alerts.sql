WITH sightings AS (
    SELECT DISTINCT lower(username) AS username, ts, realipaddress_loc_countrycode AS countrycode
    FROM device_events WHERE username IS NOT NULL AND ts IS NOT NULL AND realipaddress_loc_countrycode IS NOT NULL
)
SELECT * FROM (
    SELECT username, ts, countrycode, lag(ts) OVER w AS previous_ts, lag(countrycode) OVER w AS previous_countrycode
    FROM sightings WINDOW w AS (PARTITION BY username ORDER BY ts, countrycode)
) WHERE previous_countrycode <> countrycode AND ts - previous_ts <= INTERVAL 12 HOUR
