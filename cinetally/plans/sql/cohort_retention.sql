WITH active AS (
    SELECT DISTINCT user_id, event_ts::DATE AS active_on, min(event_ts::DATE) OVER (PARTITION BY user_id) AS first_on
    FROM history
    WHERE user_id IS NOT NULL AND event_type = 'view' AND event_ts::DATE BETWEEN '2025-03-03' AND '2025-03-30'
), grid AS (
    SELECT first_on AS cohort_date, unnest(range(DATE '2025-03-31' - first_on))::INT AS days_since,
           count(DISTINCT user_id) AS cohort_size
    FROM active GROUP BY first_on
)
SELECT grid.*, count(user_id) AS retained, count(user_id) / cohort_size AS retention
FROM grid LEFT JOIN active ON first_on = cohort_date AND active_on = cohort_date + days_since
GROUP BY 1, 2, 3
