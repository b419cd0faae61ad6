WITH played AS (
    SELECT DISTINCT * FROM history
    WHERE movie_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IN ('view', 'resume') AND duration BETWEEN 30 AND 7200
), changes AS (
    SELECT movie_id, event_ts AS instant, 1 AS change FROM played
    UNION ALL
    SELECT movie_id, event_ts + to_seconds(duration), -1 FROM played
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY movie_id ORDER BY instant) AS running FROM changes
)
SELECT movie_id, count(*) FILTER (change = 1) AS playbacks, max(running)::BIGINT AS peak_playbacks,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM levels
GROUP BY movie_id
