SELECT count(DISTINCT user_id) AS total_users,
       count(DISTINCT movie_id) FILTER (event_type = 'view') AS total_movies
FROM viewing_events
