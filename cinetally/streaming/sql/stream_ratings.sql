SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
FROM message_events
WHERE event_ts IS NOT NULL AND rating IS NOT NULL
GROUP BY window_start, movie_id
