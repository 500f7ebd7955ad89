-- Non-empty landing files repeating the exact bytes of an earlier file with the same name.
WITH f AS (
  SELECT l.file_id, any_value(f.file_name) AS file_name, any_value(f.arrived_at) AS arrived_at,
         string_agg(hex(l.content), '0A' ORDER BY l.line_no) AS bytes
  FROM landing_lines l JOIN landing_files f USING (file_id) GROUP BY l.file_id
), r AS (
  SELECT file_id, first_value(file_id) OVER (PARTITION BY file_name, bytes ORDER BY arrived_at, file_id) AS first_file_id FROM f
)
SELECT file_id, first_file_id FROM r WHERE file_id <> first_file_id
