SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
FROM viewing_events
WHERE rating IS NOT NULL
GROUP BY movie_id
