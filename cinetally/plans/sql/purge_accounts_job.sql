WITH listed AS (
    SELECT DISTINCT user_id FROM history WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY user_id, date_trunc('minute', event_ts) HAVING count(*) >= 20
), stored (store, movie_id, user_id, msg_key) AS (
    SELECT 'history', movie_id, user_id, NULL::BLOB FROM history
    UNION ALL
    SELECT 'files', movie_id, user_id, NULL FROM event_lines LEFT JOIN line_events USING (file_name, line_no)
    UNION ALL
    SELECT 'archive', movie_id, user_id, msg_key FROM topic_messages JOIN message_events USING (msg_partition, msg_offset)
)
SELECT store, movie_id, count(*) FILTER (is_listed IS NOT TRUE) AS kept_rows, count(*) FILTER (is_listed) AS removed_rows
FROM (SELECT *, user_id IN (FROM listed) OR msg_key IN (SELECT encode(user_id::VARCHAR) FROM listed) AS is_listed FROM stored)
GROUP BY store, movie_id
