-- Adds the UTC instant of "event_time" as "event_ts"; null where it is unreadable.
SELECT *,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            THEN CASE WHEN regexp_matches(event_time, '[+-]\d\d:\d\d$')
                      THEN make_timestamp(epoch_us(try_cast(event_time AS TIMESTAMPTZ)))
                      ELSE try_cast(event_time AS TIMESTAMP) END
       END AS event_ts
FROM $events
