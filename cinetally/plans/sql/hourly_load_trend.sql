WITH grid AS (
    SELECT unnest(['view', 'pause', 'resume', 'complete', 'rating']) AS event_type,
           TIMESTAMP '2025-03-03' + to_hours(range) AS hour_start
    FROM range(672)
), series AS (
    SELECT grid.*, count(event_ts) AS event_count
    FROM grid LEFT JOIN history ON history.event_type = grid.event_type AND date_trunc('hour', event_ts) = hour_start
    GROUP BY ALL
)
SELECT *, CASE WHEN row_number() OVER by_hour >= 24 THEN avg(event_count) OVER (by_hour ROWS 23 PRECEDING) END AS moving_average,
       lag(event_count, 168) OVER by_hour AS week_before
FROM series
WINDOW by_hour AS (PARTITION BY event_type ORDER BY hour_start)
