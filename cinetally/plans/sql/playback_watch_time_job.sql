WITH steps AS (
    SELECT DISTINCT user_id, movie_id, event_ts, list_position(['view', 'pause', 'resume', 'complete'], event_type) AS step
    FROM history WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_ts IS NOT NULL AND step IS NOT NULL
), linked AS (
    SELECT *, lag(step) OVER in_order AS earlier_step, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER in_order AS gap,
           step = 1 OR earlier_step IS NULL OR earlier_step = 4 OR gap > 4 * 3600e6 AS opens
    FROM steps WINDOW in_order AS (PARTITION BY user_id, movie_id ORDER BY event_ts, step)
)
SELECT user_id, movie_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, bool_or(step = 4) AS completed,
       coalesce(sum(gap) FILTER (NOT opens AND earlier_step <> 2), 0) / 1e6 AS played_seconds,
       coalesce(sum(gap) FILTER (NOT opens AND earlier_step = 2), 0) / 1e6 AS paused_seconds
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id, movie_id ORDER BY event_ts, step) AS run FROM linked)
GROUP BY user_id, movie_id, run HAVING bool_or(step = 1)
