-- Adds the JSON object in the column "text" as "document", and its seven event columns.
SELECT *,
       document ->> 'event_id' AS event_id,
       CASE WHEN json_type(document, 'user_id') LIKE '%BIGINT' THEN try_cast(document ->> 'user_id' AS INT) END AS user_id,
       CASE WHEN json_type(document, 'movie_id') LIKE '%BIGINT' THEN try_cast(document ->> 'movie_id' AS INT) END AS movie_id,
       document ->> 'event_type' AS event_type,
       document ->> 'timestamp' AS event_time,
       CASE WHEN json_type(document, 'duration') LIKE '%BIGINT' THEN try_cast(document ->> 'duration' AS INT) END AS duration,
       CASE WHEN json_type(document, 'rating') LIKE '%BIGINT' THEN try_cast(document ->> 'rating' AS INT) END AS rating
FROM (SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN try_cast(text AS JSON) END AS document FROM $texts)
