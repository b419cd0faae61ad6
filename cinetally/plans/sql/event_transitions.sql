WITH steps AS (
    SELECT DISTINCT user_id, movie_id, event_ts, event_type,
           list_position(['view', 'pause', 'resume', 'complete', 'rating'], event_type) AS step
    FROM history WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_ts IS NOT NULL AND step > 0
), moves AS (
    SELECT event_type AS from_type,
           lead(event_type, 1, 'end') OVER (PARTITION BY user_id, movie_id ORDER BY event_ts, step) AS to_type
    FROM steps
)
SELECT from_type, to_type, count(*) AS step_count, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM moves
GROUP BY 1, 2
