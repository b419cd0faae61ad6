WITH steps AS (
    SELECT *, list_position(['view', 'pause', 'resume', 'complete'], event_type) AS step FROM message_events
)
SELECT user_id, movie_id, if(event_type = 'pause', 'paused', 'playing') AS playback_state, event_ts AS last_time
FROM steps
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_ts IS NOT NULL AND step > 0
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_ts DESC, step DESC) = 1 AND event_type <> 'complete'
