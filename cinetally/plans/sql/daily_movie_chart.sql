WITH ranked AS (
    SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, movie_id)::INT AS place,
           movie_id, count(*) AS view_count, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS view_share
    FROM (SELECT *, event_ts::DATE AS event_date FROM history)
    WHERE event_type = 'view' AND movie_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY event_date, movie_id
)
SELECT today.*, yesterday.place AS previous_place
FROM ranked AS today
LEFT JOIN ranked AS yesterday ON yesterday.movie_id = today.movie_id AND yesterday.event_date = today.event_date - 1
WHERE today.place <= 20
