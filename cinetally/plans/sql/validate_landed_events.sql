SELECT file_name, line_no,
       CASE WHEN text IS NULL THEN 'blank'
            WHEN document IS NULL THEN 'unreadable'
            WHEN (event_id <> '') IS NOT TRUE THEN 'bad_event_id'
            WHEN (user_id >= 1) IS NOT TRUE THEN 'bad_user'
            WHEN (movie_id >= 1) IS NOT TRUE THEN 'bad_movie'
            WHEN (event_type IN ('view', 'pause', 'resume', 'complete', 'rating')) IS NOT TRUE THEN 'bad_type'
            WHEN event_ts IS NULL THEN 'bad_time'
            WHEN json_type(document, 'duration') <> 'NULL' AND (duration BETWEEN 30 AND 7200) IS NOT TRUE THEN 'bad_duration'
            WHEN json_type(document, 'rating') <> 'NULL' AND (rating BETWEEN 1 AND 5) IS NOT TRUE THEN 'bad_rating'
            ELSE 'ok' END AS verdict
FROM event_lines LEFT JOIN line_events USING (file_name, line_no)
