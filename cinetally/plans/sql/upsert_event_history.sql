WITH winners AS (
    SELECT event_id, user_id, movie_id, event_type, event_time, duration, rating
    FROM line_events
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS outcome FROM viewing_events ANTI JOIN winners USING (event_id)
UNION ALL
SELECT *, 'replaced' FROM winners SEMI JOIN viewing_events USING (event_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN viewing_events USING (event_id)
