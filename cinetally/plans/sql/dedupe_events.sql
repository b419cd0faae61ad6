SELECT * EXCLUDE (times), sum(times) OVER same_id::BIGINT AS copies, count(*) OVER same_id AS variants
FROM (SELECT *, count(*) AS times FROM viewing_events WHERE event_id IS NOT NULL GROUP BY ALL)
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY times DESC, user_id DESC, movie_id DESC, event_type DESC, event_time DESC, duration DESC, rating DESC
) = 1
