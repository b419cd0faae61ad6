WITH active AS (
    SELECT DISTINCT user_id, event_ts::DATE AS active_on, min(event_ts::DATE) OVER (PARTITION BY user_id) AS first_on
    FROM history WHERE user_id IS NOT NULL AND event_ts::DATE BETWEEN '2025-03-03' AND '2025-03-30'
)
SELECT event_date, count(user_id) FILTER (active_on = event_date) AS active_users,
       count(DISTINCT user_id) AS weekly_users, count(user_id) FILTER (first_on = event_date) AS new_users
FROM (SELECT DATE '2025-03-03' + range::INT AS event_date FROM range(28))
LEFT JOIN active ON active_on BETWEEN event_date - 6 AND event_date
GROUP BY event_date
