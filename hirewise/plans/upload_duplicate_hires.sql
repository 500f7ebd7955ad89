-- Incoming hire lines repeating a stored hire's name, datetime and both keys.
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
, b AS (
  SELECT file_id, line_no, fs[2] AS name, fs[3] AS datetime,
         CAST(trim(fs[4]) AS BIGINT) AS department_id, CAST(trim(fs[5]) AS BIGINT) AS job_id
  FROM fx
  WHERE NOT bad_utf8 AND file_name = 'hired_employees.csv' AND len(fs) >= 5
    AND (regexp_full_match(fs[4], ' *[+-]?[0-9]+ *') AND try_cast(trim(fs[4]) AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[5], ' *[+-]?[0-9]+ *') AND try_cast(trim(fs[5]) AS BIGINT) IS NOT NULL)
)
SELECT b.file_id, b.line_no, min(h.id) AS stored_id, CAST(count(*) AS BIGINT) AS matches
FROM b JOIN hired_employees h
  ON h.name = b.name AND h.datetime = b.datetime AND h.department_id = b.department_id AND h.job_id = b.job_id
GROUP BY b.file_id, b.line_no
