WITH spans AS (
    SELECT user_id, event_ts, count(*) OVER (
               PARTITION BY user_id ORDER BY epoch_us(event_ts) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
           ) AS events
    FROM (SELECT DISTINCT * FROM history WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
)
SELECT user_id, max(events) AS peak_events, first(event_ts ORDER BY events DESC, event_ts) AS peak_start,
       count(*) AS total_events
FROM spans
GROUP BY user_id
HAVING max(events) >= 20
