SELECT msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER by_offset - 1 AS last_missing,
       last_missing - msg_offset AS missing_count, broker_ts AS before_ts, lead(broker_ts) OVER by_offset AS after_ts
FROM message_events
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
