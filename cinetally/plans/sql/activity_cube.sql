WITH cells AS (
    SELECT isodow(event_ts)::INT AS day_of_week, hour(event_ts)::INT AS "hour", user_id, duration,
           if(event_type IN ('view', 'pause', 'resume', 'complete', 'rating'), event_type, 'other') AS event_type
    FROM history WHERE event_ts IS NOT NULL
)
SELECT day_of_week, "hour", event_type, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       avg(duration) AS avg_duration
FROM cells
GROUP BY CUBE (day_of_week, "hour", event_type)
HAVING count(*) > 0
