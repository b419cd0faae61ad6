SELECT msg_partition, msg_offset, broker_ts, event_id, user_id, movie_id, event_type, event_time, duration, rating
FROM message_events
