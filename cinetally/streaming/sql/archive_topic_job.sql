SELECT date_trunc('hour', make_timestamp(epoch_us(broker_ts))) AS arrival_hour, msg_partition, count(*) AS message_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_messages
GROUP BY ALL
