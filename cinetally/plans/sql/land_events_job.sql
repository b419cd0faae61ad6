SELECT event_id, user_id, movie_id, event_type, event_time, duration, rating
FROM viewing_events
