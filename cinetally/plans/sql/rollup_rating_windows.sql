SELECT grain, date_trunc(grain, event_ts) AS period_start, movie_id, avg(rating) AS avg_rating,
       count(*) AS rating_count, count(DISTINCT time_bucket(INTERVAL 5 MINUTE, event_ts)) AS window_count
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM message_events)
WHERE event_ts IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2, 3
