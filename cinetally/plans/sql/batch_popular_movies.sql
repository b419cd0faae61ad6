SELECT movie_id, count(*) AS view_count
FROM viewing_events
WHERE event_type = 'view'
GROUP BY movie_id
