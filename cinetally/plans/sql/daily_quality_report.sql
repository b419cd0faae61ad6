SELECT event_ts::DATE AS event_date, count(*) AS row_count,
       count(*) - count(DISTINCT (event_id, user_id, movie_id, event_type, event_time, duration, rating)) AS repeated_rows,
       count(*) - count(event_id) AS no_event_id,
       count(*) - count(user_id) AS no_user,
       count(*) - count(movie_id) AS no_movie,
       count(*) - count(*) FILTER (event_type IN ('view', 'pause', 'resume', 'complete', 'rating')) AS unknown_type,
       count(*) FILTER (duration NOT BETWEEN 30 AND 7200) AS bad_duration,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS bad_rating
FROM history
GROUP BY 1
