WITH viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'view') OVER (PARTITION BY user_id, movie_id) AS view_time
    FROM history WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), finished AS (
    SELECT *, min(event_ts) FILTER (event_type = 'complete' AND event_ts >= view_time)
                  OVER (PARTITION BY user_id, movie_id) AS complete_time
    FROM viewed WHERE view_time IS NOT NULL
)
SELECT movie_id, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (complete_time IS NOT NULL) AS finishers,
       count(DISTINCT user_id) FILTER (rating IS NOT NULL AND event_ts >= complete_time) AS raters,
       finishers / viewers AS completion_rate
FROM finished
GROUP BY movie_id
