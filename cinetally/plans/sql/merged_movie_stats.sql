WITH shares AS (
    SELECT movie_id, event_type, rating, false AS is_live FROM history WHERE event_ts < '2025-03-31'
    UNION ALL
    SELECT movie_id, event_type, rating, true FROM message_events WHERE event_ts >= '2025-03-31'
)
SELECT movie_id,
       count(*) FILTER (event_type = 'view' AND NOT is_live) AS batch_views,
       count(*) FILTER (event_type = 'view' AND is_live) AS live_views,
       count(*) FILTER (event_type = 'view') AS total_views,
       count(rating) AS rating_count, avg(rating) AS avg_rating
FROM shares
WHERE event_type = 'view' OR rating IS NOT NULL
GROUP BY movie_id
