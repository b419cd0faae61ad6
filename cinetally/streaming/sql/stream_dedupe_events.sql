SELECT DISTINCT event_id, user_id, movie_id, event_type, event_time, duration, rating
FROM message_events
WHERE event_id IS NOT NULL
