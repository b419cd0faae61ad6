WITH recent AS (
    FROM message_events WHERE event_ts >= '2025-03-31 21:01:00' AND event_ts < '2025-03-31 22:01:00'
), charts (panel, id, metric, rank_by) AS (
    SELECT 'top_users', user_id, count(*), count(*) FROM history GROUP BY 2
    UNION ALL
    SELECT 'top_movies', movie_id, count(*), count(*) FROM history WHERE event_type = 'view' GROUP BY 2
    UNION ALL
    SELECT 'top_rated_movies', movie_id, avg(rating), sum(rating)::DOUBLE / count(rating)
    FROM history GROUP BY 2 HAVING count(rating) > 10
    UNION ALL
    SELECT 'recent_movie_views', movie_id, count(*), count(*) FROM recent WHERE event_type = 'view' GROUP BY 2
    UNION ALL
    SELECT 'recent_ratings', movie_id, avg(rating), epoch(time_bucket(INTERVAL 5 MINUTE, event_ts))
    FROM message_events
    WHERE rating IS NOT NULL AND event_ts >= '2025-03-31 21:05:00' AND event_ts < '2025-03-31 22:05:00'
    GROUP BY 2, 4
)
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY rank_by DESC, id NULLS LAST)::INT AS place,
       id::VARCHAR AS label, metric
FROM charts QUALIFY place <= 20
UNION ALL
SELECT 'hourly_activity', row_number() OVER (ORDER BY hour(event_ts) NULLS LAST)::INT, hour(event_ts)::VARCHAR, count(*)
FROM history GROUP BY hour(event_ts)
UNION ALL
SELECT 'recent_event_distribution', row_number() OVER (ORDER BY event_type NULLS LAST)::INT, event_type, count(*)
FROM recent GROUP BY event_type
UNION ALL
SELECT 'total_users', 1, NULL, count(DISTINCT user_id) FROM history
UNION ALL
SELECT 'total_movies', 1, NULL, count(DISTINCT movie_id) FROM history WHERE event_type = 'view'
