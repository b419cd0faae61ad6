SELECT *, (epoch_us(resumed_at) - epoch_us(silent_since)) / 1e6 AS silent_seconds
FROM (SELECT broker_ts AS silent_since, lead(broker_ts) OVER (ORDER BY broker_ts) AS resumed_at FROM message_events)
WHERE resumed_at > silent_since + INTERVAL 5 MINUTE
