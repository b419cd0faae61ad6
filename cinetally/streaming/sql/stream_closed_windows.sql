-- A recording is read as one batch, so none of its events is lost for being late.
WITH used AS (FROM message_events WHERE event_ts <= broker_ts)
SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       event_type, count(*) AS event_count
FROM used
WHERE event_ts >= '1970-01-01'
GROUP BY window_start, event_type
HAVING window_end + INTERVAL 10 MINUTE <= (SELECT max(event_ts) FROM used)
