-- Lines of routed landing files that the upload rules cannot take, with the first reason.
WITH raw AS (
  SELECT l.file_id, l.line_no, f.file_name, f.arrived_at, try(decode(l.content)) AS t0
  FROM landing_lines l JOIN landing_files f USING (file_id)
  WHERE f.file_name IN ('departments.csv', 'jobs.csv', 'hired_employees.csv')
), fl AS (
  SELECT file_id, line_no, file_name, arrived_at, t0 IS NULL AS bad_utf8,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(t0, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(t0, '\r$', '') END AS t
  FROM raw
), fx AS (
  SELECT *, string_split(t, ',') AS fs FROM fl
)
SELECT file_id, line_no, reason FROM (
  SELECT file_id, line_no,
         CASE WHEN bad_utf8 THEN 'bad_utf8'
              WHEN t = '' THEN 'blank'
              WHEN len(fs) < CASE file_name WHEN 'hired_employees.csv' THEN 5 ELSE 2 END THEN 'short'
              WHEN NOT (regexp_full_match(fs[1], ' *[+-]?[0-9]+ *') AND try_cast(trim(fs[1]) AS BIGINT) IS NOT NULL) THEN 'bad_id'
              WHEN file_name = 'hired_employees.csv' AND NOT ((regexp_full_match(fs[4], ' *[+-]?[0-9]+ *') AND try_cast(trim(fs[4]) AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[5], ' *[+-]?[0-9]+ *') AND try_cast(trim(fs[5]) AS BIGINT) IS NOT NULL)) THEN 'bad_reference'
         END AS reason
  FROM fx) WHERE reason IS NOT NULL
