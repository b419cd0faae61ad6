SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       user_id, count(*) AS activity_count
FROM message_events
WHERE event_ts IS NOT NULL
GROUP BY window_start, user_id
