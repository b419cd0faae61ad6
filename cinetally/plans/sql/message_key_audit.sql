SELECT msg_partition, count(*) AS message_count, count(user_id) AS with_user,
       count(user_id) FILTER (msg_key IS NULL) AS missing_key,
       count(*) FILTER (msg_key <> encode(user_id::VARCHAR)) AS wrong_key
FROM message_events JOIN topic_messages USING (msg_partition, msg_offset)
GROUP BY msg_partition
