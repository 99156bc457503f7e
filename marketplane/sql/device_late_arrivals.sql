-- Device events that reached the feed more than a day late.
SELECT id, ts, ingest_ts, (epoch_us(ingest_ts) - epoch_us(ts)) / 3600000000.0 AS delay_hours
FROM device_events WHERE ingest_ts > ts + INTERVAL 24 HOUR
