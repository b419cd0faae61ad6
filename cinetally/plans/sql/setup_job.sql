FROM (VALUES
    ('batch_user_stats', 'user_id:int,total_events:bigint,movies_watched:bigint,avg_duration:double', 0),
    ('batch_popular_movies', 'movie_id:int,view_count:bigint', 0),
    ('batch_ratings_stats', 'movie_id:int,avg_rating:double,rating_count:bigint', 0),
    ('batch_hourly_stats', 'hour:int,event_count:bigint', 0),
    ('stream_movie_views', 'window_start:timestamp,window_end:timestamp,movie_id:int,view_count:bigint', 0),
    ('stream_user_activity', 'window_start:timestamp,window_end:timestamp,user_id:int,activity_count:bigint', 0),
    ('stream_event_distribution', 'window_start:timestamp,window_end:timestamp,event_type:string,event_count:bigint', 0),
    ('stream_ratings', 'window_start:timestamp,window_end:timestamp,movie_id:int,avg_rating:double,rating_count:bigint', 0)
) AS created (object_name, column_list, row_count)
UNION ALL
SELECT 'batch/events', NULL, count(*) FROM event_lines
