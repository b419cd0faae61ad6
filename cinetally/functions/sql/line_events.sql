-- The landed lines that are not blank.
SELECT file_name, line_no, landed_at, line_text AS text
FROM event_lines
WHERE trim(line_text, ' ' || chr(9)) <> ''
