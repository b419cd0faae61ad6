WITH baselines AS (
    SELECT movie_id, avg(rating) AS baseline_rating FROM viewing_events GROUP BY movie_id HAVING count(rating) > 10
)
SELECT time_bucket(INTERVAL 5 MINUTE, broker_ts) AS window_start, movie_id, avg(rating) AS avg_rating,
       count(rating) AS rating_count, baseline_rating
FROM message_events JOIN baselines USING (movie_id)
GROUP BY window_start, movie_id, baseline_rating
HAVING count(rating) >= 3 AND round(abs(avg(rating) - baseline_rating), 12) >= 1
