SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       event_type, count(*) AS event_count
FROM message_events
WHERE event_ts IS NOT NULL
GROUP BY window_start, event_type
