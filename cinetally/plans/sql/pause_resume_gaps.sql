WITH steps AS (
    SELECT DISTINCT user_id, movie_id, event_ts, event_type,
           list_position(['view', 'pause', 'resume', 'complete'], event_type) AS step
    FROM history WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_ts IS NOT NULL AND step > 0
), pauses AS (
    SELECT movie_id, CASE WHEN lead(event_type) OVER in_order = 'resume'
                          THEN epoch_us(lead(event_ts) OVER in_order) - epoch_us(event_ts) END AS micros
    FROM steps
    WINDOW in_order AS (PARTITION BY user_id, movie_id ORDER BY event_ts, step)
    QUALIFY event_type = 'pause'
)
SELECT movie_id, count(*) AS pauses, count(micros) AS resumed,
       avg(micros) / 1e6 AS avg_break_seconds, max(micros) / 1e6 AS max_break_seconds
FROM pauses
GROUP BY movie_id
