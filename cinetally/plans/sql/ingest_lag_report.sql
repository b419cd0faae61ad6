WITH lags AS (
    SELECT date_trunc('hour', broker_ts) AS arrival_hour, epoch_us(broker_ts) - epoch_us(event_ts) AS lag
    FROM message_events
)
SELECT arrival_hour, count(*) AS message_count, count(lag) AS timed_count,
       count(*) FILTER (lag < 0) AS early_count, count(*) FILTER (lag > 600000000) AS late_count,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) * 50 + 99) // 100] AS p50_lag,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) * 99 + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY arrival_hour
