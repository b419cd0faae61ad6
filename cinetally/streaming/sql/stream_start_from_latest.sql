WITH marked AS (
    SELECT *, max(msg_offset) FILTER (broker_ts < '2025-03-31 12:00:00') OVER (PARTITION BY msg_partition) AS backlog_end
    FROM message_events
)
SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM marked
WHERE backlog_end IS NULL OR msg_offset > backlog_end
GROUP BY msg_partition
