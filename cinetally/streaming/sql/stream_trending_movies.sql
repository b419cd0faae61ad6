WITH windowed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, broker_ts) - to_minutes(unnest(range(0, 60, 5))) AS window_start, movie_id
    FROM message_events WHERE event_type = 'view' AND movie_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT AS place,
       movie_id, count(*) AS view_count
FROM windowed
GROUP BY window_start, movie_id
QUALIFY place <= 20
