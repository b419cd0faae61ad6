SELECT event_type, count(*) AS total_events
FROM message_events
GROUP BY event_type
