SELECT user_id, count(*) AS total_events, count(movie_id) AS movies_watched, avg(duration) AS avg_duration
FROM viewing_events
GROUP BY user_id
