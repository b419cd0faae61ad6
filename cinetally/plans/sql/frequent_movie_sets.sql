WITH viewed AS (
    SELECT user_id, movie_id, count(DISTINCT user_id) OVER () AS users,
           count(*) OVER (PARTITION BY movie_id) / count(DISTINCT user_id) OVER () AS share
    FROM viewing_events WHERE event_type = 'view' AND user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY user_id, movie_id
), pairs AS (
    SELECT a.user_id, a.users, a.movie_id AS movie_a, b.movie_id AS movie_b, a.share * b.share AS expected
    FROM viewed AS a JOIN viewed AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
), sets AS (
    SELECT users, movie_a, movie_b, NULL::INT AS movie_c, expected FROM pairs
    UNION ALL
    SELECT c.users, movie_a, movie_b, c.movie_id, expected * c.share
    FROM pairs JOIN viewed AS c ON c.user_id = pairs.user_id AND movie_b < c.movie_id
)
SELECT movie_a, movie_b, movie_c, count(*) AS viewers, count(*) / users / expected AS lift
FROM sets
GROUP BY movie_a, movie_b, movie_c, users, expected
HAVING count(*) >= 5 AND 200 * count(*) >= users
