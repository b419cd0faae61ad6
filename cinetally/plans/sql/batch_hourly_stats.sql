SELECT hour(event_ts)::INT AS "hour", count(*) AS event_count
FROM history
GROUP BY 1
ORDER BY 1 NULLS LAST
