SELECT viewed.user_id, viewed.movie_id, viewed.event_ts AS view_time, min(completed.event_ts) AS complete_time,
       (epoch_us(complete_time) - epoch_us(view_time)) / 1e6 AS elapsed_seconds
FROM message_events AS viewed
LEFT JOIN (FROM message_events WHERE event_type = 'complete') AS completed
       ON completed.user_id = viewed.user_id AND completed.movie_id = viewed.movie_id
      AND completed.event_ts BETWEEN viewed.event_ts AND viewed.event_ts + INTERVAL 4 HOUR
WHERE viewed.event_type = 'view' AND viewed.user_id IS NOT NULL AND viewed.movie_id IS NOT NULL AND viewed.event_ts IS NOT NULL
GROUP BY 1, 2, 3
