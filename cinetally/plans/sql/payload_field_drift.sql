SELECT field.key AS field_name,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                       WHEN 'DOUBLE' THEN 'number' ELSE lower(field.type) END AS value_kind,
       count(*) AS message_count, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       field.key IN ('event_id', 'user_id', 'movie_id', 'event_type', 'timestamp', 'duration', 'rating') AS declared
FROM message_events, LATERAL json_each(document) AS field
GROUP BY 1, 2
