SELECT 'batch_user_stats' AS table_name, user_id AS group_key, count(*) AS total,
       count(movie_id) AS movies_watched, avg(duration) AS average
FROM message_events GROUP BY 2
UNION ALL
SELECT 'batch_popular_movies', movie_id, count(*), NULL, NULL FROM message_events WHERE event_type = 'view' GROUP BY 2
UNION ALL
SELECT 'batch_ratings_stats', movie_id, count(*), NULL, avg(rating) FROM message_events WHERE rating IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'batch_hourly_stats', hour(event_ts)::INT, count(*), NULL, NULL FROM message_events GROUP BY 2
