WITH RECURSIVE viewed AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM viewing_events WHERE event_type = 'view' AND user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY user_id, movie_id
), links AS MATERIALIZED (
    SELECT a.movie_id AS source, b.movie_id AS target
    FROM viewed AS a JOIN viewed AS b USING (user_id)
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience
    HAVING count(*) >= 3 AND 4 * count(*) >= a.audience + b.audience - count(*)
), reachable (movie_id, member) AS (
    SELECT movie_id, movie_id FROM viewed
    UNION
    SELECT movie_id, target FROM reachable JOIN links ON source = member
)
SELECT movie_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY movie_id
