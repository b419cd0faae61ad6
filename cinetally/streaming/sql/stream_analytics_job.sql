WITH counted (table_name, length, broker_ts, group_key, rating) AS (
    SELECT 'stream_movie_views', INTERVAL 1 MINUTE, broker_ts, movie_id::VARCHAR, NULL::INT
    FROM message_events WHERE event_type = 'view'
    UNION ALL
    SELECT 'stream_user_activity', INTERVAL 1 MINUTE, broker_ts, user_id::VARCHAR, NULL FROM message_events
    UNION ALL
    SELECT 'stream_event_distribution', INTERVAL 1 MINUTE, broker_ts, event_type, NULL FROM message_events
    UNION ALL
    SELECT 'stream_ratings', INTERVAL 5 MINUTE, broker_ts, movie_id::VARCHAR, rating
    FROM message_events WHERE rating IS NOT NULL
)
SELECT table_name, time_bucket(length, broker_ts) AS window_start, time_bucket(length, broker_ts) + length AS window_end,
       group_key, count(*) AS total, avg(rating) AS avg_rating
FROM counted
GROUP BY ALL
