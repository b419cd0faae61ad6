WITH views AS (
    SELECT movie_id, event_ts::DATE AS event_date, 1 AS seen FROM history WHERE event_type = 'view' AND movie_id IS NOT NULL
), grid AS (
    SELECT movie_id, DATE '2025-03-03' + unnest(range(28))::INT AS event_date FROM views GROUP BY movie_id
), judged AS (
    SELECT movie_id, event_date, count(seen) AS view_count, avg(count(seen)) OVER week AS baseline,
           (view_count - baseline) / greatest(stddev_pop(count(seen)) OVER week, 1) AS score
    FROM grid LEFT JOIN views USING (movie_id, event_date)
    GROUP BY movie_id, event_date
    WINDOW week AS (PARTITION BY movie_id ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
FROM judged WHERE event_date >= '2025-03-10' AND round(abs(score), 11) > 3
