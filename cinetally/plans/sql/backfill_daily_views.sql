WITH late AS (
    SELECT DISTINCT event_id, user_id, movie_id, event_type, event_time, duration, rating, event_ts
    FROM line_events ANTI JOIN viewing_events USING (event_id)
    WHERE event_id IS NOT NULL
)
SELECT event_ts::DATE AS event_date, movie_id, count(*) AS view_count, count(*) FILTER (is_late) AS late_views
FROM (SELECT *, false AS is_late FROM history UNION ALL SELECT *, true FROM late)
WHERE event_type = 'view' AND event_ts IS NOT NULL
GROUP BY 1, 2
