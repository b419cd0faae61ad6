WITH viewed AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM viewing_events WHERE event_type = 'view' AND user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY user_id, movie_id
), shared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_viewers,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM viewed AS a JOIN viewed AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience
    HAVING count(*) >= 3
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT AS place,
       other_movie_id, shared_viewers, similarity
FROM shared
QUALIFY place <= 10
