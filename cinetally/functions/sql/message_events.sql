-- The topic's messages, with each value as text; null where it is not UTF-8.
SELECT msg_partition, msg_offset, make_timestamp(epoch_us(broker_ts)) AS broker_ts, try(decode(msg_value)) AS text
FROM topic_messages
