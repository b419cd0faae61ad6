WITH batch AS (
    SELECT user_id, count(*) AS events FROM line_events GROUP BY user_id
), live AS (
    SELECT user_id, count(*) AS events, date_trunc('minute', max(broker_ts)) AS last_live_window
    FROM message_events WHERE broker_ts >= '2025-03-31' GROUP BY user_id
)
SELECT coalesce(batch.user_id, live.user_id) AS user_id, coalesce(batch.events, 0) AS batch_events,
       coalesce(live.events, 0) AS live_events, batch_events + live_events AS total_events, last_live_window
FROM batch FULL JOIN live ON batch.user_id IS NOT DISTINCT FROM live.user_id
