SELECT file_name, landed_at, line_count,
       first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original
FROM (SELECT file_name, make_timestamp(epoch_us(min(landed_at))) AS landed_at, count(*) AS line_count,
             list((line_no, line_text) ORDER BY line_no) AS content
      FROM event_lines
      GROUP BY file_name)
QUALIFY file_name <> original
