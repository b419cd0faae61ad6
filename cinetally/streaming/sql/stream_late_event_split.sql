SELECT msg_partition, msg_offset, event_id, epoch_us(broker_ts) - epoch_us(event_ts) AS lag_micros,
       CASE WHEN lag_micros IS NULL THEN 'untimed' WHEN lag_micros < 0 THEN 'ahead'
            WHEN lag_micros <= 600000000 THEN 'punctual' ELSE 'late' END AS route
FROM message_events
