WITH sides AS (
    SELECT event_ts, movie_id, event_type, false AS is_live FROM history
    UNION ALL
    SELECT event_ts, movie_id, event_type, true FROM message_events
)
SELECT date_trunc('hour', event_ts) AS hour_start, movie_id,
       count(*) FILTER (NOT is_live) AS batch_views, count(*) FILTER (is_live) AS live_views,
       CASE WHEN batch_views = live_views THEN 'equal' WHEN live_views = 0 THEN 'batch_only'
            WHEN batch_views = 0 THEN 'live_only' ELSE 'differs' END AS verdict
FROM sides
WHERE event_type = 'view' AND event_ts::DATE = '2025-03-30'
GROUP BY 1, 2
