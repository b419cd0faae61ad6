WITH votes AS (
    SELECT movie_id, first(rating ORDER BY event_ts DESC NULLS LAST, rating DESC) AS vote
    FROM history WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY user_id, movie_id
)
SELECT movie_id, count(*) AS voters, avg(vote) AS avg_rating,
       count(*) FILTER (vote = 1) AS stars_1, count(*) FILTER (vote = 2) AS stars_2, count(*) FILTER (vote = 3) AS stars_3,
       count(*) FILTER (vote = 4) AS stars_4, count(*) FILTER (vote = 5) AS stars_5
FROM votes
GROUP BY movie_id
